SELECT TIMESTAMP '2026-12-01 22:00:00' AS snapshot_ts, brand, product_name, style, category, date_added, master_switch
FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)
