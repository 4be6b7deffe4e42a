WITH fx AS (
  SELECT currency, 1.0 / rate_to_eur AS rate FROM (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY rate_date DESC) AS rn FROM fx_daily) WHERE rn = 1
  UNION ALL SELECT 'EUR', 1.0 WHERE NOT EXISTS (SELECT 1 FROM fx_daily WHERE currency = 'EUR')),
p AS (SELECT lower(regexp_replace(style, '^\s+|\s+$', '', 'g')) AS style, country_code,
             upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, sale_price, list_price
      FROM price_list
      WHERE sale_price IS NOT NULL AND list_price IS NOT NULL AND sale_price <> 0 AND list_price <> 0),
j AS (SELECT p.*, fx.rate, row_number() OVER (PARTITION BY style, country_code
             ORDER BY p.currency, sale_price, list_price) AS rn FROM p JOIN fx ON p.currency = fx.currency)
SELECT style, country_code, sale_price / rate AS price, list_price / rate AS base_price,
       sale_price AS price_original_currency
FROM j WHERE rn = 1
