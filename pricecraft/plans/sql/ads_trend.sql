WITH d AS (
WITH a AS (SELECT DISTINCT * FROM articles),
d AS (SELECT s.ad_date, upper(right(s.account_name, 2)) AS country_code,
       lower(regexp_replace(a.brand, '^\s+|\s+$', '', 'g')) AS brand,
       lower(regexp_replace(a.style_id, '^\s+|\s+$', '', 'g')) AS style,
       sum(s.impressions) AS impressions, sum(s.clicks) AS clicks
FROM ad_stats s JOIN a
  ON regexp_replace(s.material_number, '^\s+|\s+$', '', 'g') = regexp_replace(a.material_number, '^\s+|\s+$', '', 'g')
WHERE s.ad_date BETWEEN DATE '2026-11-16' AND DATE '2026-12-01' AND s.account_name LIKE '%Stridewell%'
GROUP BY 1, 2, 3, 4),
x AS (SELECT ad_date, country_code, brand, style, greatest(impressions, clicks) AS impressions, clicks FROM d),
ctr AS (SELECT *, CASE WHEN clicks IS NULL OR impressions IS NULL THEN NULL WHEN impressions = 0 THEN 0.0
                       ELSE CAST(clicks AS DOUBLE) / impressions END AS ctr FROM x)
SELECT * FROM ctr
), r AS (SELECT * FROM d WHERE ad_date BETWEEN DATE '2026-11-23' AND DATE '2026-12-01'),
e AS (SELECT * FROM d WHERE ad_date BETWEEN DATE '2026-11-16' AND DATE '2026-11-23'),
p AS (SELECT r.country_code, r.brand, r.style, r.ad_date AS rd, e.ad_date AS ed,
             CASE WHEN r.clicks IS NULL OR e.clicks IS NULL THEN NULL WHEN e.clicks = 0 AND r.clicks = 0 THEN 0.0 WHEN e.clicks = 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST(r.clicks AS DOUBLE) / e.clicks END AS clicks_ratio,
             CASE WHEN r.impressions IS NULL OR e.impressions IS NULL THEN NULL WHEN e.impressions = 0 AND r.impressions = 0 THEN 0.0 WHEN e.impressions = 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST(r.impressions AS DOUBLE) / e.impressions END AS impressions_ratio,
             CASE WHEN r.ctr IS NULL OR e.ctr IS NULL THEN NULL WHEN e.ctr = 0 AND r.ctr = 0 THEN 0.0 WHEN e.ctr = 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST(r.ctr AS DOUBLE) / e.ctr END AS ctr_ratio
      FROM r JOIN e ON r.country_code = e.country_code AND r.brand = e.brand AND r.style = e.style),
k AS (SELECT *, row_number() OVER (PARTITION BY country_code, brand, style ORDER BY rd DESC, ed DESC) AS rn
      FROM p WHERE clicks_ratio IS NOT NULL AND impressions_ratio IS NOT NULL AND ctr_ratio IS NOT NULL
        AND NOT isinf(clicks_ratio) AND NOT isinf(impressions_ratio) AND NOT isinf(ctr_ratio))
SELECT country_code, brand, style, clicks_ratio, impressions_ratio, ctr_ratio FROM k WHERE rn = 1
