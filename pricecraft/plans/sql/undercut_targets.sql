WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
r AS (SELECT row_no, max(CASE WHEN column_name = 'style' THEN v END) AS style,
             max(CASE WHEN column_name = 'country_code' THEN v END) AS country_code,
             TRY_CAST(max(CASE WHEN column_name = 'max_discount' THEN v END) AS DOUBLE) AS d
      FROM c WHERE sheet = 'undercut_targets' GROUP BY row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY style, country_code ORDER BY row_no) AS rn
      FROM r WHERE style IS NOT NULL AND country_code IS NOT NULL AND d IS NOT NULL)
SELECT style, country_code, d / 100 AS max_discount FROM k WHERE rn = 1
