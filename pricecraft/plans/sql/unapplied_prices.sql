WITH h AS (SELECT run_date, country_code, style, brand,
                  CASE WHEN NOT isnan(price_original_currency) THEN price_original_currency END AS old_price,
                  CASE WHEN NOT isnan(published_price) THEN published_price END AS published_price FROM history_list_text),
     n AS (SELECT *, lead(run_date) OVER w AS next_date, lead(old_price) OVER w AS next_price FROM h
           WINDOW w AS (PARTITION BY country_code, style ORDER BY run_date))
SELECT run_date, country_code, style, brand, old_price, published_price, next_date, next_price,
       CASE WHEN next_price IS NULL THEN 'no_price' WHEN abs(next_price - old_price) < 0.005 THEN 'unchanged' ELSE 'other' END AS status
FROM n WHERE published_price IS NOT NULL AND next_date IS NOT NULL
  AND (next_price IS NULL OR abs(next_price - published_price) >= 0.005)
