WITH own AS (SELECT ad_date, upper(right(account_name, 2)) AS country_code, regexp_replace(material_number, '^\s+|\s+$', '', 'g') AS sku,
                    clicks, CASE WHEN NOT isnan(cost) THEN cost END AS cost
             FROM ad_stats WHERE ad_date BETWEEN DATE '2026-11-17' AND DATE '2026-12-01' AND contains(account_name, 'Stridewell')),
     a AS (SELECT regexp_replace(material_number, '^\s+|\s+$', '', 'g') AS sku, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand,
                  lower(regexp_replace(style_id, '^\s+|\s+$', '', 'g')) AS style FROM (SELECT DISTINCT * FROM articles)),
     both_sides AS (
       SELECT country_code, brand, style, clicks, cost, 0 AS quantity, NULL::DOUBLE AS revenue FROM own JOIN a USING (sku)
       UNION ALL
       SELECT country_code, brand, style, 0, NULL, quantity, CASE WHEN NOT isnan(unit_price) THEN quantity * unit_price END
       FROM {{load_order_lines}} WHERE order_date >= DATE '2026-11-17'),
     t AS (SELECT country_code, brand, style, sum(clicks)::BIGINT AS clicks, round(coalesce(sum(cost), 0), 2) AS ad_cost,
                  sum(quantity)::BIGINT AS units, round(coalesce(sum(revenue), 0), 2) AS revenue FROM both_sides GROUP BY ALL)
SELECT *, CASE WHEN revenue > 0 THEN ad_cost / revenue * 100 END AS ad_cost_pct FROM t
