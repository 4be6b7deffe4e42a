WITH lines AS (SELECT * FROM {{load_order_lines}}
               WHERE order_date BETWEEN DATE '2026-11-01' AND DATE '2026-12-01' AND unit_price IS NOT NULL AND NOT isnan(unit_price)),
     costs AS (SELECT country_code, lower(regexp_replace(style, '^\s+|\s+$', '', 'g')) AS style, cost_date, max(unit_cost) AS unit_cost
               FROM purchase_costs WHERE unit_cost IS NOT NULL AND NOT isnan(unit_cost) GROUP BY ALL),
     costed AS (SELECT l.*, c.unit_cost FROM lines l ASOF LEFT JOIN costs c
                ON l.country_code = c.country_code AND l.style = c.style AND l.order_date >= c.cost_date),
     sums AS (SELECT brand, country_code, sum(quantity)::BIGINT AS units,
                     coalesce(sum(quantity) FILTER (unit_cost IS NULL), 0)::BIGINT AS uncosted_units,
                     round(coalesce(sum(quantity * unit_price) FILTER (unit_cost IS NOT NULL), 0), 2) AS revenue,
                     round(coalesce(sum(quantity * unit_cost), 0), 3) AS cost
              FROM costed GROUP BY ALL)
SELECT *, CASE WHEN revenue <> 0 THEN (revenue - cost) / revenue * 100 END AS margin_pct FROM sums
