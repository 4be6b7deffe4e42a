WITH m AS (
WITH c AS (
WITH b AS (
WITH f AS (
WITH a AS (SELECT DISTINCT * FROM articles
           WHERE brand IS NOT NULL AND style_id IS NOT NULL AND name IS NOT NULL AND active = 1),
     n AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand,
                  lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name,
                  lower(regexp_replace(style_id, '^\s+|\s+$', '', 'g')) AS style FROM a),
     p AS (SELECT DISTINCT brand, brand || ' ' || regexp_replace(replace(name, brand, ''), '^\s+|\s+$', '', 'g') AS product_name, style FROM n),
     cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot))
SELECT * FROM p WHERE style NOT IN (SELECT style FROM cat WHERE style IS NOT NULL)
), e AS (
  SELECT DISTINCT column_name AS list_name, lower(nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '')) AS pattern
  FROM settings_cells WHERE sheet = 'blocklist' AND column_name IN ('brand', 'product_name', 'style'))
SELECT * FROM f
WHERE NOT EXISTS (
  SELECT 1 FROM e WHERE e.pattern IS NOT NULL
    AND ((e.list_name IN ('brand', 'product_name') AND regexp_matches(f.product_name, e.pattern))
         OR (e.list_name = 'style' AND regexp_matches(f.style, e.pattern))))
), inv AS (
WITH d AS (SELECT max(balance_date) AS day FROM stock_balances)
SELECT lower(regexp_replace(s.brand, '^\s+|\s+$', '', 'g')) AS brand,
       lower(regexp_replace(s.style_id, '^\s+|\s+$', '', 'g')) AS style,
       sum(b.quantity) AS quantity, max(b.balance_date) AS balance_date
FROM stock_balances b JOIN style_master s ON b.style_key = s.style_key, d
WHERE b.balance_date = d.day AND b.entity_id = 10 AND b.warehouse_excluded = 0
GROUP BY 1, 2
)
SELECT b.brand, b.product_name, b.style, CASE WHEN inv.quantity > 0 THEN 'ST' ELSE 'IMP' END AS category,
       DATE '2026-12-01' AS date_added
FROM b LEFT JOIN inv ON b.brand = inv.brand AND b.style = inv.style
), cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)),
u AS (SELECT DISTINCT brand, product_name, style, category, date_added FROM cat
      UNION ALL SELECT brand, product_name, style, category, date_added FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY brand, style
                 ORDER BY category ASC NULLS LAST, product_name ASC NULLS LAST, date_added ASC) AS rn FROM u)
SELECT brand, product_name, style, category, date_added FROM r WHERE rn = 1
), live AS (
SELECT DISTINCT lower(regexp_replace(style_id, '^\s+|\s+$', '', 'g')) AS style
FROM articles WHERE shop_stock > 0 AND style_id IS NOT NULL
)
SELECT * FROM m WHERE style IN (SELECT style FROM live)
