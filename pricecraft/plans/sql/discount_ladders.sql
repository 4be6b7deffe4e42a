WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
r AS (SELECT substr(sheet, 1, length(sheet) - length('__discount_levels')) AS category, row_no,
             lower(max(CASE WHEN column_name = 'brand' THEN v END)) AS brand,
             max(CASE WHEN column_name = 'country' THEN v END) AS country,
             TRY_CAST(max(CASE WHEN column_name = 'season_weeks' THEN v END) AS DOUBLE) AS w,
             TRY_CAST(max(CASE WHEN column_name = 'level_1' THEN v END) AS DOUBLE) AS l1,
             TRY_CAST(max(CASE WHEN column_name = 'level_2' THEN v END) AS DOUBLE) AS l2,
             TRY_CAST(max(CASE WHEN column_name = 'level_3' THEN v END) AS DOUBLE) AS l3,
             TRY_CAST(max(CASE WHEN column_name = 'level_4' THEN v END) AS DOUBLE) AS l4,
             TRY_CAST(max(CASE WHEN column_name = 'level_5' THEN v END) AS DOUBLE) AS l5
      FROM c WHERE sheet LIKE '%\_\_discount\_levels' ESCAPE '\' GROUP BY sheet, row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY category, brand, country ORDER BY row_no DESC) AS rn FROM r)
SELECT category, brand, country, CAST(trunc(w) AS INTEGER) AS season_weeks,
       l1 / 100 AS level_1, l2 / 100 AS level_2, l3 / 100 AS level_3, l4 / 100 AS level_4, l5 / 100 AS level_5
FROM k WHERE rn = 1 AND w IS NOT NULL AND l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL AND l4 IS NOT NULL AND l5 IS NOT NULL
