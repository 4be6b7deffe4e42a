WITH k AS (SELECT DISTINCT brand, style_id FROM articles
           WHERE brand IS NOT NULL AND style_id IS NOT NULL AND name IS NOT NULL AND active = 1),
     j AS (SELECT lower(regexp_replace(s.style_id, '^\s+|\s+$', '', 'g')) AS style,
                  s.item_category, s.item_group0, s.item_group1, s.item_group2
           FROM style_master s JOIN k ON s.brand = k.brand AND s.style_id = k.style_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY style ORDER BY item_category ASC NULLS LAST,
                  item_group0 ASC NULLS LAST, item_group1 ASC NULLS LAST, item_group2 ASC NULLS LAST) AS rn FROM j)
SELECT style, item_category, item_group0, item_group1, item_group2 FROM r WHERE rn = 1
