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
