SELECT snapshot_ts, brand, product_name, style, category, date_added, wait_after_release, master_switch,
       changed_last_days, AT__auto_pricing, FR__auto_pricing, DE__auto_pricing, CH__auto_pricing, GB__auto_pricing,
       CASE WHEN regexp_replace(AT__discount, '^\s+|\s+$', '', 'g') IN ('', 'None') THEN NULL ELSE regexp_replace(AT__discount, '^\s+|\s+$', '', 'g') END AS AT__discount,
       CASE WHEN regexp_replace(FR__discount, '^\s+|\s+$', '', 'g') IN ('', 'None') THEN NULL ELSE regexp_replace(FR__discount, '^\s+|\s+$', '', 'g') END AS FR__discount,
       CASE WHEN regexp_replace(DE__discount, '^\s+|\s+$', '', 'g') IN ('', 'None') THEN NULL ELSE regexp_replace(DE__discount, '^\s+|\s+$', '', 'g') END AS DE__discount,
       CASE WHEN regexp_replace(CH__discount, '^\s+|\s+$', '', 'g') IN ('', 'None') THEN NULL ELSE regexp_replace(CH__discount, '^\s+|\s+$', '', 'g') END AS CH__discount,
       CASE WHEN regexp_replace(GB__discount, '^\s+|\s+$', '', 'g') IN ('', 'None') THEN NULL ELSE regexp_replace(GB__discount, '^\s+|\s+$', '', 'g') END AS GB__discount
FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)
