WITH w AS (SELECT brand, style, country_code FROM {{scrape_watchlist}}, (VALUES ('AT'), ('FR'), ('DE'), ('CH'), ('GB')) c(country_code)),
     seen AS (SELECT lower(trim(style)) AS style, upper(country_code) AS country_code, max(scrape_date) AS last_scraped
              FROM scraped_offers WHERE scrape_date <= DATE '2026-12-01' GROUP BY ALL),
     offers AS (SELECT lower(trim(style)) AS style, country_code, bool_and(is_own) AS ours FROM {{flag_own_shop}} GROUP BY ALL),
     priced AS (SELECT lower(trim(style)) AS style, country_code, count(DISTINCT seller) AS sellers, min(price_eur) AS lowest_price
                FROM {{plausible_offers}} GROUP BY ALL)
SELECT w.*, CASE WHEN sellers IS NOT NULL THEN 'priced' WHEN NOT ours THEN 'rejected' WHEN ours THEN 'own_shop'
                 WHEN last_scraped >= DATE '2026-11-28' THEN 'no_match' WHEN last_scraped IS NOT NULL THEN 'stale' ELSE 'not_scraped' END AS status,
       coalesce(sellers, 0) AS sellers, lowest_price, last_scraped
FROM w LEFT JOIN seen USING (style, country_code) LEFT JOIN offers USING (style, country_code) LEFT JOIN priced USING (style, country_code)
