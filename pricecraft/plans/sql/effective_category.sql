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
