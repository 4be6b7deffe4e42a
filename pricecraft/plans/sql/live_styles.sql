SELECT DISTINCT lower(regexp_replace(style_id, '^\s+|\s+$', '', 'g')) AS style
FROM articles WHERE shop_stock > 0 AND style_id IS NOT NULL
