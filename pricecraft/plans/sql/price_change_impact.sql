WITH h AS (SELECT run_date, country_code, style, price_original_currency AS new_price,
                  lag(price_original_currency) OVER (PARTITION BY country_code, style ORDER BY run_date) AS old_price
           FROM {{upsert_price_history}} WHERE price_original_currency IS NOT NULL AND NOT isnan(price_original_currency)),
     c AS (SELECT * FROM h WHERE old_price <> new_price AND run_date + 2 <= DATE '2026-12-01'),
     s AS (SELECT * FROM {{daily_style_sales}})
SELECT c.run_date AS change_date, c.country_code, c.style, c.old_price, c.new_price,
       CASE WHEN c.old_price <> 0 THEN (c.new_price - c.old_price) / c.old_price * 100 END AS change_pct,
       coalesce((SELECT sum(quantity) FROM s WHERE s.country_code = c.country_code AND s.style = lower(trim(c.style))
                 AND s.order_date BETWEEN c.run_date - 3 AND c.run_date - 1), 0)::BIGINT AS units_before,
       coalesce((SELECT sum(quantity) FROM s WHERE s.country_code = c.country_code AND s.style = lower(trim(c.style))
                 AND s.order_date BETWEEN c.run_date AND c.run_date + 2), 0)::BIGINT AS units_after
FROM c
