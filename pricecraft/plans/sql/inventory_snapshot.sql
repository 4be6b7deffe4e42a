WITH d AS (SELECT max(balance_date) AS day FROM stock_balances)
SELECT lower(regexp_replace(s.brand, '^\s+|\s+$', '', 'g')) AS brand,
       lower(regexp_replace(s.style_id, '^\s+|\s+$', '', 'g')) AS style,
       sum(b.quantity) AS quantity, max(b.balance_date) AS balance_date
FROM stock_balances b JOIN style_master s ON b.style_key = s.style_key, d
WHERE b.balance_date = d.day AND b.entity_id = 10 AND b.warehouse_excluded = 0
GROUP BY 1, 2
