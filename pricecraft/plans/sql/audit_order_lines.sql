WITH h AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items),
     a AS (SELECT ean, bool_or(brand IS NOT NULL AND style_id IS NOT NULL AND name IS NOT NULL) AS whole FROM articles GROUP BY ean),
     fx AS (SELECT DISTINCT rate_date, currency FROM fx_daily),
     j AS (SELECT i.*, h.order_id AS known, h.order_date, upper(h.currency) AS currency, a.ean AS found, a.whole, fx.currency AS rated
           FROM i LEFT JOIN h ON i.order_id = h.order_id LEFT JOIN a ON i.ean = a.ean
                  LEFT JOIN fx ON fx.rate_date = h.order_date AND fx.currency = upper(h.currency)
           WHERE h.order_id IS NULL OR (h.sales_org = '1000' AND h.channel = '10' AND h.order_date >= DATE '2024-01-01'))
SELECT * FROM (
  SELECT order_id, ean, line_no, quantity, net_amount,
         CASE WHEN known IS NULL THEN 'no_order'
              WHEN order_date > DATE '2026-12-01' THEN 'future_date'
              WHEN ean IS NULL OR trim(ean) = '' THEN 'no_ean'
              WHEN found IS NULL THEN 'unknown_ean'
              WHEN NOT whole THEN 'incomplete_article'
              WHEN quantity = 0 THEN 'zero_quantity'
              WHEN net_amount IS NULL OR isnan(net_amount) THEN 'no_amount'
              WHEN currency IS NULL OR (currency <> 'EUR' AND rated IS NULL) THEN 'no_rate' END AS reason
  FROM j) WHERE reason IS NOT NULL
