WITH ss AS (
WITH cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY style ORDER BY category DESC NULLS LAST,
         product_name DESC NULLS LAST, brand DESC NULLS LAST) AS rn FROM cat) WHERE rn = 1),
pb AS (SELECT product_name, brand AS pbrand FROM (SELECT product_name, brand, row_number() OVER (PARTITION BY product_name
       ORDER BY category DESC NULLS LAST, product_name DESC NULLS LAST, brand DESC NULLS LAST) AS rn FROM last) WHERE rn = 1)
SELECT l.style, l.product_name, coalesce(pb.pbrand, l.brand) AS brand, l.category, l.master_switch, l.date_added,
       coalesce(l.wait_after_release, 0) AS wait_after_release, coalesce(l.changed_last_days, 0) AS changed_last_days
FROM last l LEFT JOIN pb ON l.product_name = pb.product_name
), scs AS (
WITH cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY style ORDER BY category DESC NULLS LAST,
         product_name DESC NULLS LAST, brand DESC NULLS LAST) AS rn FROM cat) WHERE rn = 1),
d AS (SELECT style, 'AT' AS country_code, AT__discount AS d, AT__auto_pricing AS a FROM last
      UNION ALL SELECT style, 'FR', FR__discount, FR__auto_pricing FROM last
      UNION ALL SELECT style, 'DE', DE__discount, DE__auto_pricing FROM last
      UNION ALL SELECT style, 'CH', CH__discount, CH__auto_pricing FROM last
      UNION ALL SELECT style, 'GB', GB__discount, GB__auto_pricing FROM last)
SELECT style, country_code, TRY_CAST(regexp_replace(d, '^\s+|\s+$', '', 'g') AS DOUBLE) / 100 AS manual_discount,
       a AS auto_pricing FROM d
), dsc AS (
WITH m AS (
  SELECT CAST(run_ts AS DATE) AS run_date, country_code, style, run_ts,
         CASE WHEN isnan(sell_power_week) THEN NULL ELSE sell_power_week END AS sell_power_week,
         CASE WHEN isnan(price_original_currency) THEN NULL ELSE price_original_currency END AS price_original_currency,
         last_changed_days_ago
  FROM price_history),
 merged AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_date, country_code, style
            ORDER BY run_ts DESC, sell_power_week DESC NULLS LAST, price_original_currency DESC NULLS LAST) AS rn FROM m) WHERE rn = 1)
, w AS (SELECT *, CASE country_code WHEN 'AT' THEN 0 WHEN 'FR' THEN 1 WHEN 'DE' THEN 2 WHEN 'CH' THEN 3 WHEN 'GB' THEN 4 ELSE -1 END AS pos
        FROM merged WHERE run_date BETWEEN DATE '2026-11-24' AND DATE '2026-11-29' AND last_changed_days_ago IS NOT NULL),
  r AS (SELECT *, row_number() OVER (PARTITION BY style ORDER BY run_date DESC, pos DESC) AS rn FROM w)
SELECT style, last_changed_days_ago FROM r WHERE rn = 1
), g AS (SELECT ss.style, c.country_code, ss.master_switch, ss.changed_last_days FROM ss, (VALUES ('AT'), ('FR'), ('DE'), ('CH'), ('GB')) c(country_code))
SELECT g.style, g.country_code,
       CASE WHEN g.master_switch = 1 AND scs.auto_pricing = 1 THEN 1 ELSE 0 END AS master_switch,
       CAST(coalesce(dsc.last_changed_days_ago, 0) AS INTEGER) AS last_changed_days_ago,
       coalesce(g.changed_last_days, 0) > coalesce(dsc.last_changed_days_ago, 0) AS changed_last_days
FROM g LEFT JOIN scs ON g.style = scs.style AND g.country_code = scs.country_code
       LEFT JOIN dsc ON g.style = dsc.style
