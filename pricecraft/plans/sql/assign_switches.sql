WITH cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)),
f AS (SELECT DISTINCT brand, style FROM cat),
sr AS (SELECT column_name, lower(nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '')) AS v FROM settings_cells WHERE sheet = 'style_removal'),
br AS (SELECT column_name, lower(nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '')) AS v FROM settings_cells WHERE sheet = 'brand_removal')
SELECT f.brand, f.style,
       CASE WHEN f.style IN (SELECT v FROM sr WHERE column_name = 'style_for_removal' AND v IS NOT NULL)
              OR f.brand IN (SELECT v FROM br WHERE column_name = 'brand_for_removal' AND v IS NOT NULL) THEN 0 ELSE 1 END AS master_switch,
       CASE WHEN f.style IN (SELECT v FROM sr WHERE column_name = 'AT') OR f.brand IN (SELECT v FROM br WHERE column_name = 'AT') THEN 0 ELSE 1 END AS AT__auto_pricing,
       CASE WHEN f.style IN (SELECT v FROM sr WHERE column_name = 'FR') OR f.brand IN (SELECT v FROM br WHERE column_name = 'FR') THEN 0 ELSE 1 END AS FR__auto_pricing,
       CASE WHEN f.style IN (SELECT v FROM sr WHERE column_name = 'DE') OR f.brand IN (SELECT v FROM br WHERE column_name = 'DE') THEN 0 ELSE 1 END AS DE__auto_pricing,
       CASE WHEN f.style IN (SELECT v FROM sr WHERE column_name = 'CH') OR f.brand IN (SELECT v FROM br WHERE column_name = 'CH') THEN 0 ELSE 1 END AS CH__auto_pricing,
       CASE WHEN f.style IN (SELECT v FROM sr WHERE column_name = 'GB') OR f.brand IN (SELECT v FROM br WHERE column_name = 'GB') THEN 0 ELSE 1 END AS GB__auto_pricing
FROM f
