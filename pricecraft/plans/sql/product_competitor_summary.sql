WITH names AS (SELECT DISTINCT product_name, lower(trim(style)) AS style FROM {{latest_catalog}}),
     important AS (SELECT DISTINCT country_code, seller, is_important FROM {{flag_important_competitors}}),
     o AS (SELECT n.product_name, p.country_code, p.seller, p.url, p.price_eur, i.is_important
           FROM {{plausible_offers}} p JOIN names n ON n.style = lower(trim(p.style)) JOIN important i USING (country_code, seller))
SELECT product_name, country_code, count(DISTINCT seller) AS count_all, list_sort(list(DISTINCT seller)) AS shops_all,
       list(url ORDER BY url) AS links_all, list(price_eur ORDER BY url) AS prices_all,
       count(DISTINCT seller) FILTER (is_important) AS count_important,
       coalesce(list_sort(list(DISTINCT seller) FILTER (is_important)), []) AS shops_important,
       coalesce(list(url ORDER BY url) FILTER (is_important), []) AS links_important,
       coalesce(list(price_eur ORDER BY url) FILTER (is_important), []) AS prices_important
FROM o GROUP BY ALL
