WITH cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY style ORDER BY category DESC NULLS LAST,
         product_name DESC NULLS LAST, brand DESC NULLS LAST) AS rn FROM cat) WHERE rn = 1)
SELECT style, coalesce(date_diff('day', date_added, DATE '2026-11-30') < coalesce(wait_after_release, 14), false) AS is_new
FROM last
