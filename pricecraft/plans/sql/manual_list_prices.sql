WITH c AS (SELECT row_no, column_name,
                  nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v
           FROM settings_cells WHERE sheet = 'manual_prices'),
r AS (SELECT row_no, max(CASE WHEN column_name = 'material_number' THEN v END) AS material_number,
             TRY_CAST(replace(max(CASE WHEN column_name = 'list_price_eur' THEN v END), ',', '.') AS DOUBLE) AS list_price_eur
      FROM c GROUP BY row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY material_number ORDER BY row_no DESC) AS rn
      FROM r WHERE material_number IS NOT NULL AND list_price_eur IS NOT NULL)
SELECT material_number, list_price_eur FROM k WHERE rn = 1
