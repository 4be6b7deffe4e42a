WITH pe AS (
WITH fx AS (
  SELECT currency, 1.0 / rate_to_eur AS rate FROM (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY rate_date DESC) AS rn FROM fx_daily) WHERE rn = 1
  UNION ALL SELECT 'EUR', 1.0 WHERE NOT EXISTS (SELECT 1 FROM fx_daily WHERE currency = 'EUR')),
p AS (SELECT lower(regexp_replace(style, '^\s+|\s+$', '', 'g')) AS style, country_code,
             upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, sale_price, list_price
      FROM price_list
      WHERE sale_price IS NOT NULL AND list_price IS NOT NULL AND sale_price <> 0 AND list_price <> 0),
j AS (SELECT p.*, fx.rate, row_number() OVER (PARTITION BY style, country_code
             ORDER BY p.currency, sale_price, list_price) AS rn FROM p JOIN fx ON p.currency = fx.currency)
SELECT style, country_code, sale_price / rate AS price, list_price / rate AS base_price,
       sale_price AS price_original_currency
FROM j WHERE rn = 1
), mp AS (
WITH c AS (SELECT row_no, column_name,
                  nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v
           FROM settings_cells WHERE sheet = 'manual_prices'),
r AS (SELECT row_no, max(CASE WHEN column_name = 'material_number' THEN v END) AS material_number,
             TRY_CAST(replace(max(CASE WHEN column_name = 'list_price_eur' THEN v END), ',', '.') AS DOUBLE) AS list_price_eur
      FROM c GROUP BY row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY material_number ORDER BY row_no DESC) AS rn
      FROM r WHERE material_number IS NOT NULL AND list_price_eur IS NOT NULL)
SELECT material_number, list_price_eur FROM k WHERE rn = 1
), mm AS (
SELECT DISTINCT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand,
       lower(regexp_replace(style_id, '^\s+|\s+$', '', 'g')) AS style,
       regexp_replace(material_number, '^\s+|\s+$', '', 'g') AS material_number
FROM articles
WHERE brand IS NOT NULL AND style_id IS NOT NULL AND name IS NOT NULL AND active = 1
  AND material_number IS NOT NULL
), sm AS (
  SELECT style, list_price_eur FROM (
    SELECT mm.style, mp.list_price_eur, row_number() OVER (PARTITION BY mm.style ORDER BY mm.material_number) AS rn
    FROM mm JOIN mp ON mm.material_number = mp.material_number) WHERE rn = 1)
SELECT pe.style, pe.country_code, pe.price, coalesce(sm.list_price_eur, pe.base_price) AS base_price,
       pe.price_original_currency
FROM pe LEFT JOIN sm ON pe.style = sm.style
