WITH h AS (
WITH k AS (SELECT DISTINCT brand, style_id FROM articles
           WHERE brand IS NOT NULL AND style_id IS NOT NULL AND name IS NOT NULL AND active = 1),
     j AS (SELECT lower(regexp_replace(s.style_id, '^\s+|\s+$', '', 'g')) AS style,
                  s.item_category, s.item_group0, s.item_group1, s.item_group2
           FROM style_master s JOIN k ON s.brand = k.brand AND s.style_id = k.style_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY style ORDER BY item_category ASC NULLS LAST,
                  item_group0 ASC NULLS LAST, item_group1 ASC NULLS LAST, item_group2 ASC NULLS LAST) AS rn FROM j)
SELECT style, item_category, item_group0, item_group1, item_group2 FROM r WHERE rn = 1
), gr AS (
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
), m AS (
  SELECT h.style, gr.rule_id, gr.group_logic,
         (CASE WHEN gr.category = 'All' THEN 0.5 ELSE 1 END) + (CASE WHEN gr.group0 = 'All' THEN 0.5 ELSE 2 END)
         + (CASE WHEN gr.group1 = 'All' THEN 0.5 ELSE 4 END) + (CASE WHEN gr.group2 = 'All' THEN 0.5 ELSE 8 END) AS score
  FROM h JOIN gr ON (gr.category = h.item_category OR gr.category = 'All') AND (gr.group0 = h.item_group0 OR gr.group0 = 'All')
                AND (gr.group1 = h.item_group1 OR gr.group1 = 'All') AND (gr.group2 = h.item_group2 OR gr.group2 = 'All')),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY style ORDER BY score DESC) AS rn FROM m) WHERE rn = 1)
SELECT s.style, b.rule_id, coalesce(b.group_logic, 'OFF') AS group_logic,
       CASE WHEN b.rule_id IS NULL THEN s.style ELSE CAST(b.rule_id AS VARCHAR) END AS demand_key, b.score
FROM (SELECT DISTINCT style FROM h) s LEFT JOIN b ON s.style = b.style
