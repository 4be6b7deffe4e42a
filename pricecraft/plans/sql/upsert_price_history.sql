WITH m AS (
  SELECT CAST(run_ts AS DATE) AS run_date, country_code, style, run_ts,
         CASE WHEN isnan(sell_power_week) THEN NULL ELSE sell_power_week END AS sell_power_week,
         CASE WHEN isnan(price_original_currency) THEN NULL ELSE price_original_currency END AS price_original_currency,
         last_changed_days_ago
  FROM price_history),
 merged AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_date, country_code, style
            ORDER BY run_ts DESC, sell_power_week DESC NULLS LAST, price_original_currency DESC NULLS LAST) AS rn FROM m) WHERE rn = 1)
SELECT * FROM merged
