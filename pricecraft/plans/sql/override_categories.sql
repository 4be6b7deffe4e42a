WITH cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)),
f AS (SELECT brand, style, category FROM (
        SELECT *, row_number() OVER (PARTITION BY brand, style ORDER BY category ASC NULLS LAST, product_name ASC NULLS LAST) AS rn
        FROM cat) WHERE rn = 1),
-- Column position of each category list, left to right.
l AS (SELECT lower(nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '')) AS style, column_name AS list, CASE column_name WHEN 'HARD_SALE' THEN 0 WHEN 'SOFT_SALE' THEN 1 WHEN 'ENTRY_SALE' THEN 2 WHEN 'IMP' THEN 3 WHEN 'DESTROY_COMPETITORS' THEN 4 WHEN 'TEAM_SALE' THEN 5 WHEN 'DROPSHIPMENT' THEN 6 WHEN 'CARRYOVERS' THEN 7 WHEN 'TEAMSPORT_OVERSTOCK' THEN 8 WHEN 'TOTAL_CLEARANCE' THEN 9 WHEN 'INDOOR_SHOES' THEN 10 END AS pos
      FROM settings_cells WHERE sheet = 'category_lists'),
b AS (SELECT style, arg_max(list, pos) AS list FROM l WHERE style IS NOT NULL AND pos IS NOT NULL GROUP BY style)
SELECT f.brand, f.style, coalesce(b.list, f.category) AS category FROM f LEFT JOIN b ON f.style = b.style
