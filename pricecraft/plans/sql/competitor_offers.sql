SELECT * FROM (
  SELECT scrape_date, upper(country_code) AS country_code, brand, style, upper(currency) AS currency,
         price, lower(seller) AS seller, link AS url
  FROM scraped_offers
  WHERE scrape_date BETWEEN DATE '2026-11-28' AND DATE '2026-12-01'
    AND (query_in_link > 90 OR name_in_link > 90 OR style_in_link > 90
         OR query_in_title > 90 OR name_in_title > 90 OR style_in_title > 90))
WHERE scrape_date IS NOT NULL AND country_code IS NOT NULL AND brand IS NOT NULL AND style IS NOT NULL
  AND currency IS NOT NULL AND price IS NOT NULL AND seller IS NOT NULL AND url IS NOT NULL
