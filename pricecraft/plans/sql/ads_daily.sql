WITH a AS (SELECT DISTINCT * FROM articles)
SELECT s.ad_date, upper(right(s.account_name, 2)) AS country_code,
       lower(regexp_replace(a.brand, '^\s+|\s+$', '', 'g')) AS brand,
       lower(regexp_replace(a.style_id, '^\s+|\s+$', '', 'g')) AS style,
       sum(s.impressions) AS impressions, sum(s.clicks) AS clicks, sum(s.cost) AS cost
FROM ad_stats s JOIN a
  ON regexp_replace(s.material_number, '^\s+|\s+$', '', 'g') = regexp_replace(a.material_number, '^\s+|\s+$', '', 'g')
WHERE s.ad_date BETWEEN DATE '2026-11-28' AND DATE '2026-12-01' AND s.account_name LIKE '%Stridewell%'
GROUP BY 1, 2, 3, 4
