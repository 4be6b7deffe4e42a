WITH ec AS (
WITH ss AS (
WITH cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY style ORDER BY category DESC NULLS LAST,
         product_name DESC NULLS LAST, brand DESC NULLS LAST) AS rn FROM cat) WHERE rn = 1),
pb AS (SELECT product_name, brand AS pbrand FROM (SELECT product_name, brand, row_number() OVER (PARTITION BY product_name
       ORDER BY category DESC NULLS LAST, product_name DESC NULLS LAST, brand DESC NULLS LAST) AS rn FROM last) WHERE rn = 1)
SELECT l.style, l.product_name, coalesce(pb.pbrand, l.brand) AS brand, l.category, l.master_switch, l.date_added,
       coalesce(l.wait_after_release, 0) AS wait_after_release, coalesce(l.changed_last_days, 0) AS changed_last_days
FROM last l LEFT JOIN pb ON l.product_name = pb.product_name
), ut AS (
WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
r AS (SELECT row_no, max(CASE WHEN column_name = 'style' THEN v END) AS style,
             max(CASE WHEN column_name = 'country_code' THEN v END) AS country_code,
             TRY_CAST(max(CASE WHEN column_name = 'max_discount' THEN v END) AS DOUBLE) AS d
      FROM c WHERE sheet = 'undercut_targets' GROUP BY row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY style, country_code ORDER BY row_no) AS rn
      FROM r WHERE style IS NOT NULL AND country_code IS NOT NULL AND d IS NOT NULL)
SELECT style, country_code, d / 100 AS max_discount FROM k WHERE rn = 1
), inv AS (
WITH d AS (SELECT max(balance_date) AS day FROM stock_balances)
SELECT lower(regexp_replace(s.brand, '^\s+|\s+$', '', 'g')) AS brand,
       lower(regexp_replace(s.style_id, '^\s+|\s+$', '', 'g')) AS style,
       sum(b.quantity) AS quantity, max(b.balance_date) AS balance_date
FROM stock_balances b JOIN style_master s ON b.style_key = s.style_key, d
WHERE b.balance_date = d.day AND b.entity_id = 10 AND b.warehouse_excluded = 0
GROUP BY 1, 2
), st AS (SELECT style, sum(quantity) AS q FROM inv GROUP BY style),
g AS (SELECT ss.style, c.country_code, ss.category FROM ss, (VALUES ('AT'), ('FR'), ('DE'), ('CH'), ('GB')) c(country_code))
SELECT g.style, g.country_code, g.category,
       CASE WHEN EXISTS (SELECT 1 FROM ut WHERE ut.style = g.style AND ut.country_code = g.country_code) THEN 'DESTROY_COMPETITORS'
            WHEN g.category = 'ST' AND st.q <= 5 THEN 'IMP'
            ELSE g.category END AS effective_category
FROM g LEFT JOIN st ON g.style = st.style
), h AS (
WITH k AS (SELECT DISTINCT brand, style_id FROM articles
           WHERE brand IS NOT NULL AND style_id IS NOT NULL AND name IS NOT NULL AND active = 1),
     j AS (SELECT lower(regexp_replace(s.style_id, '^\s+|\s+$', '', 'g')) AS style,
                  s.item_category, s.item_group0, s.item_group1, s.item_group2
           FROM style_master s JOIN k ON s.brand = k.brand AND s.style_id = k.style_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY style ORDER BY item_category ASC NULLS LAST,
                  item_group0 ASC NULLS LAST, item_group1 ASC NULLS LAST, item_group2 ASC NULLS LAST) AS rn FROM j)
SELECT style, item_category, item_group0, item_group1, item_group2 FROM r WHERE rn = 1
), ss AS (
WITH cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY style ORDER BY category DESC NULLS LAST,
         product_name DESC NULLS LAST, brand DESC NULLS LAST) AS rn FROM cat) WHERE rn = 1),
pb AS (SELECT product_name, brand AS pbrand FROM (SELECT product_name, brand, row_number() OVER (PARTITION BY product_name
       ORDER BY category DESC NULLS LAST, product_name DESC NULLS LAST, brand DESC NULLS LAST) AS rn FROM last) WHERE rn = 1)
SELECT l.style, l.product_name, coalesce(pb.pbrand, l.brand) AS brand, l.category, l.master_switch, l.date_added,
       coalesce(l.wait_after_release, 0) AS wait_after_release, coalesce(l.changed_last_days, 0) AS changed_last_days
FROM last l LEFT JOIN pb ON l.product_name = pb.product_name
), lo AS (
WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
r AS (SELECT max(CASE WHEN column_name = 'category' THEN v END) AS category, row_no,
             lower(max(CASE WHEN column_name = 'brand' THEN v END)) AS brand,
             max(CASE WHEN column_name = 'country' THEN v END) AS country,
             max(CASE WHEN column_name = 'item_category' THEN v END) AS item_category,
             TRY_CAST(max(CASE WHEN column_name = 'season_weeks' THEN v END) AS DOUBLE) AS w,
             TRY_CAST(max(CASE WHEN column_name = 'level_1' THEN v END) AS DOUBLE) AS l1,
             TRY_CAST(max(CASE WHEN column_name = 'level_2' THEN v END) AS DOUBLE) AS l2,
             TRY_CAST(max(CASE WHEN column_name = 'level_3' THEN v END) AS DOUBLE) AS l3,
             TRY_CAST(max(CASE WHEN column_name = 'level_4' THEN v END) AS DOUBLE) AS l4,
             TRY_CAST(max(CASE WHEN column_name = 'level_5' THEN v END) AS DOUBLE) AS l5
      FROM c WHERE sheet = 'discount_level_overrides' GROUP BY sheet, row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY category, brand, country, item_category ORDER BY row_no DESC) AS rn FROM r)
SELECT category, brand, country, item_category, CAST(trunc(w) AS INTEGER) AS season_weeks,
       l1 / 100 AS level_1, l2 / 100 AS level_2, l3 / 100 AS level_3, l4 / 100 AS level_4, l5 / 100 AS level_5
FROM k WHERE rn = 1 AND w IS NOT NULL AND l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL AND l4 IS NOT NULL AND l5 IS NOT NULL
), dl AS (
WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
r AS (SELECT substr(sheet, 1, length(sheet) - length('__discount_levels')) AS category, row_no,
             lower(max(CASE WHEN column_name = 'brand' THEN v END)) AS brand,
             max(CASE WHEN column_name = 'country' THEN v END) AS country,
             TRY_CAST(max(CASE WHEN column_name = 'season_weeks' THEN v END) AS DOUBLE) AS w,
             TRY_CAST(max(CASE WHEN column_name = 'level_1' THEN v END) AS DOUBLE) AS l1,
             TRY_CAST(max(CASE WHEN column_name = 'level_2' THEN v END) AS DOUBLE) AS l2,
             TRY_CAST(max(CASE WHEN column_name = 'level_3' THEN v END) AS DOUBLE) AS l3,
             TRY_CAST(max(CASE WHEN column_name = 'level_4' THEN v END) AS DOUBLE) AS l4,
             TRY_CAST(max(CASE WHEN column_name = 'level_5' THEN v END) AS DOUBLE) AS l5
      FROM c WHERE sheet LIKE '%\_\_discount\_levels' ESCAPE '\' GROUP BY sheet, row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY category, brand, country ORDER BY row_no DESC) AS rn FROM r)
SELECT category, brand, country, CAST(trunc(w) AS INTEGER) AS season_weeks,
       l1 / 100 AS level_1, l2 / 100 AS level_2, l3 / 100 AS level_3, l4 / 100 AS level_4, l5 / 100 AS level_5
FROM k WHERE rn = 1 AND w IS NOT NULL AND l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL AND l4 IS NOT NULL AND l5 IS NOT NULL
), g AS (
  SELECT ec.style, ec.country_code, ss.brand, h.item_category,
         CASE WHEN ec.effective_category = 'HARD_SALE' THEN
                CASE WHEN h.item_group0 = 'Footwear' THEN 'HARD_SALE_FOOTWEAR'
                     WHEN h.item_group0 = 'Apparel' THEN 'HARD_SALE_APPAREL' ELSE 'HARD_SALE_ACCESSORIES' END
              ELSE ec.effective_category END AS ladder_category
  FROM ec LEFT JOIN h ON ec.style = h.style LEFT JOIN ss ON ec.style = ss.style)
SELECT g.style, g.country_code, g.ladder_category,
       CASE WHEN lo.category IS NOT NULL THEN 'override' WHEN dl.category IS NOT NULL THEN 'ladder' END AS source,
       CASE WHEN lo.category IS NOT NULL THEN lo.season_weeks ELSE dl.season_weeks END AS season_weeks,
       CASE WHEN lo.category IS NOT NULL THEN lo.level_1 ELSE dl.level_1 END AS level_1,
       CASE WHEN lo.category IS NOT NULL THEN lo.level_2 ELSE dl.level_2 END AS level_2,
       CASE WHEN lo.category IS NOT NULL THEN lo.level_3 ELSE dl.level_3 END AS level_3,
       CASE WHEN lo.category IS NOT NULL THEN lo.level_4 ELSE dl.level_4 END AS level_4,
       CASE WHEN lo.category IS NOT NULL THEN lo.level_5 ELSE dl.level_5 END AS level_5
FROM g LEFT JOIN lo ON lo.category = g.ladder_category AND lo.brand = g.brand AND lo.country = g.country_code
                    AND lo.item_category = g.item_category
       LEFT JOIN dl ON dl.category = g.ladder_category AND dl.brand = g.brand AND dl.country = g.country_code
