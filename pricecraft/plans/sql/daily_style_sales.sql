WITH h AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items),
     a AS (SELECT DISTINCT * FROM articles)
SELECT h.order_date,
       CASE WHEN h.sales_office IS NULL THEN 'NA'
            ELSE upper(right(regexp_replace(h.sales_office, '^\s+|\s+$', '', 'g'), 2)) END AS country_code,
       lower(regexp_replace(a.style_id, '^\s+|\s+$', '', 'g')) AS style,
       sum(i.quantity) AS quantity
FROM i JOIN h ON i.order_id = h.order_id
       JOIN a ON i.ean = a.ean
WHERE h.sales_org = '1000' AND h.channel = '10'
  AND h.order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-01'
  AND a.brand IS NOT NULL AND a.style_id IS NOT NULL AND a.name IS NOT NULL
GROUP BY 1, 2, 3
