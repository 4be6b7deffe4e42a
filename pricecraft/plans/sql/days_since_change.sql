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
