WITH h AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items),
     a AS (SELECT DISTINCT * FROM articles),
     fx AS (SELECT DISTINCT rate_date, currency, rate_to_eur FROM fx_daily),
     lines AS (
       SELECT i.order_id, h.order_date,
              CASE WHEN h.sales_office IS NULL THEN 'NA'
                   ELSE upper(right(regexp_replace(h.sales_office, '^\s+|\s+$', '', 'g'), 2)) END AS country_code,
              lower(regexp_replace(a.brand, '^\s+|\s+$', '', 'g')) AS brand,
              lower(regexp_replace(a.style_id, '^\s+|\s+$', '', 'g')) AS style,
              i.quantity,
              CASE WHEN i.quantity = 0 OR i.net_amount IS NULL THEN NULL
                   ELSE i.net_amount * coalesce(fx.rate_to_eur, 1.0) / i.quantity END AS unit_price
       FROM i JOIN h ON i.order_id = h.order_id JOIN a ON i.ean = a.ean
            LEFT JOIN fx ON fx.rate_date = h.order_date AND fx.currency = upper(h.currency)
       WHERE h.sales_org = '1000' AND h.channel = '10'
         AND h.order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-01'
         AND a.brand IS NOT NULL AND a.style_id IS NOT NULL AND a.name IS NOT NULL),
     cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot))
, pl AS (SELECT * FROM lines WHERE order_date BETWEEN DATE '2026-05-24' AND DATE '2026-12-01'
                AND style IN (SELECT style FROM cat)),
  sp AS (SELECT date_diff('day', min(order_date), max(order_date)) AS span FROM pl)
, inv AS (
WITH d AS (SELECT max(balance_date) AS day FROM stock_balances)
SELECT lower(regexp_replace(s.brand, '^\s+|\s+$', '', 'g')) AS brand,
       lower(regexp_replace(s.style_id, '^\s+|\s+$', '', 'g')) AS style,
       sum(b.quantity) AS quantity, max(b.balance_date) AS balance_date
FROM stock_balances b JOIN style_master s ON b.style_key = s.style_key, d
WHERE b.balance_date = d.day AND b.entity_id = 10 AND b.warehouse_excluded = 0
GROUP BY 1, 2
), st AS (SELECT style, sum(quantity) AS stock FROM inv GROUP BY style),
  w AS (SELECT sum(CASE WHEN order_date >= DATE '2026-11-30' - CAST(least(7, span) AS INTEGER) THEN quantity ELSE 0 END) AS s7, style
        FROM pl, sp GROUP BY style),
  j AS (SELECT s.style, st.stock, st.stock AS earlier, coalesce(w.s7, 0) AS s7
        FROM (SELECT DISTINCT style FROM cat) s LEFT JOIN st ON s.style = st.style LEFT JOIN w ON s.style = w.style)
SELECT style, stock, earlier AS earlier_stock,
       CASE WHEN earlier IS NULL THEN NULL WHEN earlier = 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST(stock AS DOUBLE) / earlier END AS stock_ratio,
       CASE WHEN earlier IS NULL THEN NULL WHEN earlier = 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST(s7 AS DOUBLE) / earlier END AS sold_ratio
FROM j
