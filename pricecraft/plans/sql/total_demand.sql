WITH mpg AS (
WITH h AS (
WITH k AS (SELECT DISTINCT brand, style_id FROM articles
           WHERE brand IS NOT NULL AND style_id IS NOT NULL AND name IS NOT NULL AND active = 1),
     j AS (SELECT lower(regexp_replace(s.style_id, '^\s+|\s+$', '', 'g')) AS style,
                  s.item_category, s.item_group0, s.item_group1, s.item_group2
           FROM style_master s JOIN k ON s.brand = k.brand AND s.style_id = k.style_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY style ORDER BY item_category ASC NULLS LAST,
                  item_group0 ASC NULLS LAST, item_group1 ASC NULLS LAST, item_group2 ASC NULLS LAST) AS rn FROM j)
SELECT style, item_category, item_group0, item_group1, item_group2 FROM r WHERE rn = 1
), gr AS (
WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
r AS (SELECT row_no, max(CASE WHEN column_name = 'category' THEN v END) AS category,
             max(CASE WHEN column_name = 'group0' THEN v END) AS group0,
             max(CASE WHEN column_name = 'group1' THEN v END) AS group1,
             max(CASE WHEN column_name = 'group2' THEN v END) AS group2,
             max(CASE WHEN column_name = 'settings' THEN v END) AS settings
      FROM c WHERE sheet = 'group_rules' GROUP BY row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY category, group0, group1, group2 ORDER BY row_no DESC) AS rn
      FROM r WHERE category IS NOT NULL AND group0 IS NOT NULL AND group1 IS NOT NULL AND group2 IS NOT NULL AND settings IS NOT NULL)
SELECT row_no AS rule_id, category, group0, group1, group2, settings AS group_logic FROM k WHERE rn = 1
), m AS (
  SELECT h.style, gr.rule_id, gr.group_logic,
         (CASE WHEN gr.category = 'All' THEN 0.5 ELSE 1 END) + (CASE WHEN gr.group0 = 'All' THEN 0.5 ELSE 2 END)
         + (CASE WHEN gr.group1 = 'All' THEN 0.5 ELSE 4 END) + (CASE WHEN gr.group2 = 'All' THEN 0.5 ELSE 8 END) AS score
  FROM h JOIN gr ON (gr.category = h.item_category OR gr.category = 'All') AND (gr.group0 = h.item_group0 OR gr.group0 = 'All')
                AND (gr.group1 = h.item_group1 OR gr.group1 = 'All') AND (gr.group2 = h.item_group2 OR gr.group2 = 'All')),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY style ORDER BY score DESC) AS rn FROM m) WHERE rn = 1)
SELECT s.style, b.rule_id, coalesce(b.group_logic, 'OFF') AS group_logic,
       CASE WHEN b.rule_id IS NULL THEN s.style ELSE CAST(b.rule_id AS VARCHAR) END AS demand_key, b.score
FROM (SELECT DISTINCT style FROM h) s LEFT JOIN b ON s.style = b.style
), gat AS (
WITH t AS (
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
), h AS (
WITH k AS (SELECT DISTINCT brand, style_id FROM articles
           WHERE brand IS NOT NULL AND style_id IS NOT NULL AND name IS NOT NULL AND active = 1),
     j AS (SELECT lower(regexp_replace(s.style_id, '^\s+|\s+$', '', 'g')) AS style,
                  s.item_category, s.item_group0, s.item_group1, s.item_group2
           FROM style_master s JOIN k ON s.brand = k.brand AND s.style_id = k.style_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY style ORDER BY item_category ASC NULLS LAST,
                  item_group0 ASC NULLS LAST, item_group1 ASC NULLS LAST, item_group2 ASC NULLS LAST) AS rn FROM j)
SELECT style, item_category, item_group0, item_group1, item_group2 FROM r WHERE rn = 1
), gr AS (
WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
r AS (SELECT row_no, max(CASE WHEN column_name = 'category' THEN v END) AS category,
             max(CASE WHEN column_name = 'group0' THEN v END) AS group0,
             max(CASE WHEN column_name = 'group1' THEN v END) AS group1,
             max(CASE WHEN column_name = 'group2' THEN v END) AS group2,
             max(CASE WHEN column_name = 'settings' THEN v END) AS settings
      FROM c WHERE sheet = 'group_rules' GROUP BY row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY category, group0, group1, group2 ORDER BY row_no DESC) AS rn
      FROM r WHERE category IS NOT NULL AND group0 IS NOT NULL AND group1 IS NOT NULL AND group2 IS NOT NULL AND settings IS NOT NULL)
SELECT row_no AS rule_id, category, group0, group1, group2, settings AS group_logic FROM k WHERE rn = 1
), m AS (SELECT DISTINCT h.style, gr.rule_id FROM h JOIN gr ON (gr.category = h.item_category OR gr.category = 'All') AND (gr.group0 = h.item_group0 OR gr.group0 = 'All')
                AND (gr.group1 = h.item_group1 OR gr.group1 = 'All') AND (gr.group2 = h.item_group2 OR gr.group2 = 'All'))
SELECT m.rule_id, t.country_code,
       round(avg(t.clicks_ratio), 9) AS clicks_ratio,
       round(avg(t.impressions_ratio), 9) AS impressions_ratio,
       round(avg(t.ctr_ratio), 9) AS ctr_ratio
FROM t JOIN m ON t.style = m.style GROUP BY m.rule_id, t.country_code
), adt AS (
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
), at1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY style, country_code ORDER BY brand DESC) AS rn FROM adt) WHERE rn = 1),
cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)),
g AS (SELECT s.style, c.country_code FROM (SELECT DISTINCT style FROM cat) s, (VALUES ('AT'), ('FR'), ('DE'), ('CH'), ('GB')) c(country_code)),
v AS (SELECT g.style, g.country_code,
             CASE WHEN mpg.rule_id IS NOT NULL THEN gat.impressions_ratio ELSE at1.impressions_ratio END AS i,
             CASE WHEN mpg.rule_id IS NOT NULL THEN gat.ctr_ratio ELSE at1.ctr_ratio END AS c
      FROM g LEFT JOIN mpg ON g.style = mpg.style
             LEFT JOIN gat ON gat.rule_id = mpg.rule_id AND gat.country_code = g.country_code
             LEFT JOIN at1 ON at1.style = g.style AND at1.country_code = g.country_code)
SELECT style, country_code, i AS impressions_demand, c AS ctr_demand,
       CASE WHEN i IS NULL AND c IS NULL THEN NULL WHEN i IS NULL THEN c WHEN c IS NULL THEN i ELSE (i + c) / 2 END AS total_demand
FROM v
