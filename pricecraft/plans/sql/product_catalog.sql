WITH a AS (SELECT DISTINCT * FROM articles
           WHERE brand IS NOT NULL AND style_id IS NOT NULL AND name IS NOT NULL AND active = 1),
     n AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand,
                  lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name,
                  lower(regexp_replace(style_id, '^\s+|\s+$', '', 'g')) AS style FROM a)
SELECT DISTINCT brand,
       brand || ' ' || regexp_replace(replace(name, brand, ''), '^\s+|\s+$', '', 'g') AS product_name,
       style
FROM n
