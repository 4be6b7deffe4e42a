WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
r AS (SELECT row_no, lower(max(CASE WHEN column_name = 'style' THEN v END)) AS style,
             TRY_CAST(max(CASE WHEN column_name = 'wait_after_release' THEN v END) AS DOUBLE) AS w
      FROM c WHERE sheet = 'release_wait' GROUP BY row_no),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY style ORDER BY row_no DESC) AS rn FROM r WHERE style IS NOT NULL)
      WHERE rn = 1 AND w IS NOT NULL AND w = floor(w)),
cat AS (SELECT DISTINCT brand, style FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot))
SELECT cat.brand, cat.style, CAST(coalesce(k.w, 21) AS INTEGER) AS wait_after_release FROM cat LEFT JOIN k ON cat.style = k.style
