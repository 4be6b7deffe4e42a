WITH cs AS (
WITH po AS (
WITH lo AS (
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
), ob AS (
WITH pe AS (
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
), mp AS (
WITH c AS (SELECT row_no, column_name,
                  nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v
           FROM settings_cells WHERE sheet = 'manual_prices'),
r AS (SELECT row_no, max(CASE WHEN column_name = 'material_number' THEN v END) AS material_number,
             TRY_CAST(replace(max(CASE WHEN column_name = 'list_price_eur' THEN v END), ',', '.') AS DOUBLE) AS list_price_eur
      FROM c GROUP BY row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY material_number ORDER BY row_no DESC) AS rn
      FROM r WHERE material_number IS NOT NULL AND list_price_eur IS NOT NULL)
SELECT material_number, list_price_eur FROM k WHERE rn = 1
), mm AS (
SELECT DISTINCT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand,
       lower(regexp_replace(style_id, '^\s+|\s+$', '', 'g')) AS style,
       regexp_replace(material_number, '^\s+|\s+$', '', 'g') AS material_number
FROM articles
WHERE brand IS NOT NULL AND style_id IS NOT NULL AND name IS NOT NULL AND active = 1
  AND material_number IS NOT NULL
), sm AS (
  SELECT style, list_price_eur FROM (
    SELECT mm.style, mp.list_price_eur, row_number() OVER (PARTITION BY mm.style ORDER BY mm.material_number) AS rn
    FROM mm JOIN mp ON mm.material_number = mp.material_number) WHERE rn = 1)
SELECT pe.style, pe.country_code, pe.price, coalesce(sm.list_price_eur, pe.base_price) AS base_price,
       pe.price_original_currency
FROM pe LEFT JOIN sm ON pe.style = sm.style
)
SELECT lo.*, ob.base_price
FROM lo LEFT JOIN ob ON lower(regexp_replace(lo.style, '^\s+|\s+$', '', 'g')) = ob.style AND lo.country_code = ob.country_code
WHERE NOT (contains(lo.url, 'Stridewell') OR contains(lo.url, 'stridewell')
           OR contains(lo.seller, 'Stridewell') OR contains(lo.seller, 'stridewell'))
  AND CASE WHEN ob.base_price IS NOT NULL THEN lo.price_eur > 0.5 * ob.base_price AND lo.price_eur <= 2 * ob.base_price
           ELSE lo.price_eur > 0 AND lo.price_eur <= 1000 END
), fi AS (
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
), imp AS (SELECT DISTINCT country_code, seller, is_important FROM fi),
x AS (SELECT lower(regexp_replace(po.style, '^\s+|\s+$', '', 'g')) AS style, po.country_code, po.url, po.seller,
             po.price_eur, coalesce(imp.is_important, false) AS is_important
      FROM po LEFT JOIN imp ON po.country_code = imp.country_code AND po.seller = imp.seller)
SELECT style, country_code,
       count(DISTINCT seller) AS count_all,
       list_sort(list_distinct(list(seller))) AS shops_all,
       list(url ORDER BY url) AS links_all,
       list(price_eur ORDER BY url) AS prices_all,
       count(DISTINCT seller) FILTER (WHERE is_important) AS count_important,
       coalesce(list_sort(list_distinct(list(seller) FILTER (WHERE is_important))), []::VARCHAR[]) AS shops_important,
       coalesce(list(url ORDER BY url) FILTER (WHERE is_important), []::VARCHAR[]) AS links_important,
       coalesce(list(price_eur ORDER BY url) FILTER (WHERE is_important), []::DOUBLE[]) AS prices_important
FROM x GROUP BY style, country_code
), cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)),
g AS (SELECT s.style, c.country_code FROM (SELECT DISTINCT style FROM cat) s, (VALUES ('AT'), ('FR'), ('DE'), ('CH'), ('GB')) c(country_code))
SELECT g.style, g.country_code,
       coalesce(cs.count_all, 0) AS style_count_all,
       coalesce(cs.links_all, []::VARCHAR[]) AS style_links_all,
       coalesce(cs.prices_all, []::DOUBLE[]) AS style_prices_all,
       coalesce(cs.count_important, 0) AS style_count_important,
       coalesce(cs.links_important, []::VARCHAR[]) AS style_links_important,
       coalesce(cs.prices_important, []::DOUBLE[]) AS style_prices_important
FROM g LEFT JOIN cs ON g.style = cs.style AND g.country_code = cs.country_code
