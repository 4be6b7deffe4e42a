WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
r AS (SELECT row_no, max(CASE WHEN column_name = 'country_code' THEN v END) AS country_code,
             max(CASE WHEN column_name = 'target_margin' THEN v END) AS target_margin,
             max(CASE WHEN column_name = 'use_in_country' THEN v END) AS use_in_country
      FROM c WHERE sheet = 'margins' GROUP BY row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY row_no DESC) AS rn FROM r)
SELECT country_code, TRY_CAST(target_margin AS DOUBLE) AS target_margin,
       CAST(TRY_CAST(use_in_country AS DOUBLE) AS INTEGER) AS use_in_country FROM k WHERE rn = 1
