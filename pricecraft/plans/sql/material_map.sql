SELECT DISTINCT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand,
       lower(regexp_replace(style_id, '^\s+|\s+$', '', 'g')) AS style,
       regexp_replace(material_number, '^\s+|\s+$', '', 'g') AS material_number
FROM articles
WHERE brand IS NOT NULL AND style_id IS NOT NULL AND name IS NOT NULL AND active = 1
  AND material_number IS NOT NULL
