WITH e AS (
WITH o AS (
SELECT * FROM (
  SELECT scrape_date, upper(country_code) AS country_code, brand, style, upper(currency) AS currency,
         price, lower(seller) AS seller, link AS url
  FROM scraped_offers
  WHERE scrape_date BETWEEN DATE '2026-11-28' AND DATE '2026-12-01'
    AND (query_in_link > 90 OR name_in_link > 90 OR style_in_link > 90
         OR query_in_title > 90 OR name_in_title > 90 OR style_in_title > 90))
WHERE scrape_date IS NOT NULL AND country_code IS NOT NULL AND brand IS NOT NULL AND style IS NOT NULL
  AND currency IS NOT NULL AND price IS NOT NULL AND seller IS NOT NULL AND url IS NOT NULL
),
cc AS (SELECT * FROM (VALUES ('AT', 'EUR'), ('FR', 'EUR'), ('DE', 'EUR'), ('CH', 'CHF'), ('GB', 'GBP')) t(country_code, ccy)),
fx AS (SELECT currency, 1.0 / rate_to_eur AS rate FROM (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY rate_date DESC) AS rn FROM fx_daily) WHERE rn = 1
  UNION ALL SELECT 'EUR', 1.0 WHERE NOT EXISTS (SELECT 1 FROM fx_daily WHERE currency = 'EUR'))
SELECT o.scrape_date, o.country_code, o.brand, o.style,
       CASE WHEN regexp_replace(o.currency, '^\s+|\s+$', '', 'g') = '' THEN cc.ccy ELSE o.currency END AS currency,
       o.price, o.seller, o.url, round_even(o.price / fx.rate, 2) AS price_eur
FROM o JOIN cc ON o.country_code = cc.country_code LEFT JOIN fx ON fx.currency = cc.ccy
),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY scrape_date DESC, price_eur ASC NULLS FIRST,
                                   seller ASC NULLS FIRST, country_code ASC NULLS FIRST) AS rn FROM e)
SELECT scrape_date, country_code, brand, style, currency, price, seller, url, price_eur FROM r WHERE rn = 1
