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
SELECT c.product_name, min(pl.order_date) AS first_sale
FROM (SELECT DISTINCT product_name, style FROM cat) c JOIN pl ON c.style = pl.style
GROUP BY 1
