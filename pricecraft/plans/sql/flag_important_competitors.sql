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
), rc AS (
WITH c AS (SELECT upper(column_name) AS country_code,
                  replace(replace(replace(replace(lower(nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '')),
                          'https:', ''), 'http:', ''), '//', ''), 'www', '') AS s
           FROM settings_cells WHERE sheet = 'relevant_competitors'),
p AS (SELECT country_code, string_split(s, '.') AS parts FROM c WHERE s IS NOT NULL)
SELECT DISTINCT country_code, CASE WHEN len(parts) = 1 THEN parts[1] ELSE parts[len(parts) - 1] END AS site FROM p
), pairs AS (
  SELECT s.country_code, s.seller, rc.site,
         list_sort(list_distinct(regexp_extract_all(lower(s.seller), '[\p{L}\p{N}]+'))) AS ta,
         list_sort(list_distinct(regexp_extract_all(lower(rc.site), '[\p{L}\p{N}]+'))) AS tb
  FROM (SELECT DISTINCT country_code, seller FROM o) s JOIN rc ON s.country_code = rc.country_code),
j AS (SELECT *, array_to_string(ta, ' ') AS sa, array_to_string(tb, ' ') AS sb FROM pairs),
sl AS (SELECT *, CASE WHEN length(sa) <= length(sb) THEN sa ELSE sb END AS s,
                 CASE WHEN length(sa) <= length(sb) THEN sb ELSE sa END AS l FROM j),
sc AS (SELECT country_code, seller,
              CASE WHEN len(ta) = 0 OR len(tb) = 0 THEN 0.0
                   WHEN len(list_intersect(ta, tb)) > 0 THEN 100.0
                   ELSE list_max(list_transform(range(0, length(l) - length(s) + 1),
                          lambda i: 100.0 * (1 - levenshtein(s, substr(l, i + 1, length(s))) / length(s)))) END AS score
       FROM sl),
imp AS (SELECT DISTINCT country_code, seller FROM sc WHERE score > 90)
SELECT o.*, EXISTS (SELECT 1 FROM imp WHERE imp.country_code = o.country_code AND imp.seller = o.seller) AS is_important
FROM o
