WITH cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY style ORDER BY category DESC NULLS LAST,
         product_name DESC NULLS LAST, brand DESC NULLS LAST) AS rn FROM cat) WHERE rn = 1),
pb AS (SELECT product_name, brand AS pbrand FROM (SELECT product_name, brand, row_number() OVER (PARTITION BY product_name
       ORDER BY category DESC NULLS LAST, product_name DESC NULLS LAST, brand DESC NULLS LAST) AS rn FROM last) WHERE rn = 1)
SELECT l.style, l.product_name, coalesce(pb.pbrand, l.brand) AS brand, l.category, l.master_switch, l.date_added,
       coalesce(l.wait_after_release, 0) AS wait_after_release, coalesce(l.changed_last_days, 0) AS changed_last_days
FROM last l LEFT JOIN pb ON l.product_name = pb.product_name
