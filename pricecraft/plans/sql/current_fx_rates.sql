WITH r AS (SELECT currency, rate_date, rate_to_eur,
                  row_number() OVER (PARTITION BY currency ORDER BY rate_date DESC) AS rn FROM fx_daily)
SELECT currency, 1.0 / rate_to_eur AS rate, rate_date FROM r WHERE rn = 1
UNION ALL
SELECT 'EUR', 1.0, NULL WHERE NOT EXISTS (SELECT 1 FROM fx_daily WHERE currency = 'EUR')
