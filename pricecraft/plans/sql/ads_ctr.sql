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
