WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
r AS (SELECT row_no, max(CASE WHEN column_name = 'country_code' THEN v END) AS country_code,
             max(CASE WHEN column_name = 'category' THEN v END) AS category,
             max(CASE WHEN column_name = 'setting' THEN v END) AS setting,
             max(CASE WHEN column_name = 'rate_pct' THEN v END) AS rate_pct
      FROM c WHERE sheet = 'sell_through' GROUP BY row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY country_code, category ORDER BY row_no DESC) AS rn FROM r)
SELECT country_code, category AS item_category, setting, TRY_CAST(rate_pct AS DOUBLE) AS rate_pct FROM k WHERE rn = 1
