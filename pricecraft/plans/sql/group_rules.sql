WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
r AS (SELECT row_no, max(CASE WHEN column_name = 'category' THEN v END) AS category,
             max(CASE WHEN column_name = 'group0' THEN v END) AS group0,
             max(CASE WHEN column_name = 'group1' THEN v END) AS group1,
             max(CASE WHEN column_name = 'group2' THEN v END) AS group2,
             max(CASE WHEN column_name = 'settings' THEN v END) AS settings
      FROM c WHERE sheet = 'group_rules' GROUP BY row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY category, group0, group1, group2 ORDER BY row_no DESC) AS rn
      FROM r WHERE category IS NOT NULL AND group0 IS NOT NULL AND group1 IS NOT NULL AND group2 IS NOT NULL AND settings IS NOT NULL)
SELECT row_no AS rule_id, category, group0, group1, group2, settings AS group_logic FROM k WHERE rn = 1
