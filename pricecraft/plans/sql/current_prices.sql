SELECT lower(regexp_replace(style, '^\s+|\s+$', '', 'g')) AS style, country_code,
       upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, sale_price, list_price
FROM price_list
WHERE sale_price IS NOT NULL AND list_price IS NOT NULL AND sale_price <> 0 AND list_price <> 0
