WITH w AS (SELECT brand, style, country_code, (DATE '2026-12-01' - order_date) // 7 AS week, sum(quantity) AS units,
                  ln(sum(quantity * unit_price) / sum(quantity)) AS x, ln(sum(quantity)) AS y
           FROM {{load_order_lines}}
           WHERE order_date >= DATE '2026-12-01' - 181 AND quantity > 0 AND isfinite(unit_price) AND unit_price > 0 GROUP BY ALL),
     d AS (SELECT *, x - avg(x) OVER s AS dx, y - avg(y) OVER s AS dy FROM w WINDOW s AS (PARTITION BY brand, style, country_code)),
     t AS (SELECT brand, country_code, sum(dx * dx) AS xx, sum(dy * dy) AS yy, sum(dx * dy) AS xy,
                  count(DISTINCT style) AS series, count(*) AS weeks FROM d GROUP BY ALL)
SELECT brand, country_code, CASE WHEN xx < 1e-12 THEN NULL WHEN yy < 1e-12 THEN 0 ELSE xy / xx END AS elasticity,
       CASE WHEN xx >= 1e-12 AND yy >= 1e-12 THEN xy * xy / (xx * yy) END AS r_squared, series, weeks FROM t
