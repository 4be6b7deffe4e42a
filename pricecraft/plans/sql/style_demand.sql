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
, scs AS (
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
), w AS (SELECT pl.style,
          sum(CASE WHEN order_date >= DATE '2026-11-30' - CAST(least(7, span) AS INTEGER) THEN quantity ELSE 0 END) AS s7,
          sum(CASE WHEN order_date >= DATE '2026-11-30' - CAST(least(14, span) AS INTEGER) THEN quantity ELSE 0 END) AS s14
        FROM pl JOIN scs ON pl.style = scs.style AND pl.country_code = scs.country_code AND scs.auto_pricing = 1, sp
        GROUP BY pl.style),
  d AS (SELECT s.style, coalesce(s7, 0) AS cur, coalesce(s14, 0) - coalesce(s7, 0) AS prev
        FROM (SELECT DISTINCT style FROM cat) s LEFT JOIN w ON s.style = w.style)
SELECT style, cur, prev,
       CASE WHEN prev = 0 THEN CAST(greatest(cur, 0) AS DOUBLE) ELSE CAST(cur AS DOUBLE) / prev END AS demand
FROM d
