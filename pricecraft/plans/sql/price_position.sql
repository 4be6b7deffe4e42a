WITH h AS (SELECT run_date, country_code, brand, price,
                  regexp_full_match(important_prices, '\s*\[\s*([0-9]+(\.[0-9]+)?(\s*,\s*[0-9]+(\.[0-9]+)?)*)?\s*\]\s*')
                  AND regexp_full_match(important_in_stock, '\s*\[\s*((True|False)(\s*,\s*(True|False))*)?\s*\]\s*') AS well_formed,
                  regexp_extract_all(important_prices, '[0-9.]+') AS p, regexp_extract_all(important_in_stock, 'True|False') AS s
           FROM history_list_text WHERE price > 0 AND NOT isnan(price)),
     r AS (SELECT *, coalesce(well_formed AND len(p) = len(s), false) AS readable FROM h),
     n AS (SELECT *, CASE WHEN readable THEN
                  list_min([x[1]::DOUBLE FOR x IN list_zip(p, s) IF x[2] = 'True' AND x[1]::DOUBLE > 0]) END AS rival FROM r)
SELECT run_date, country_code, brand, count(*) FILTER (price < rival) AS cheaper, count(*) FILTER (price = rival) AS equal,
       count(*) FILTER (price > rival) AS dearer, count(*) FILTER (readable AND rival IS NULL) AS alone,
       count(*) FILTER (NOT readable) AS unreadable, avg(price / rival * 100) AS price_index
FROM n GROUP BY ALL
