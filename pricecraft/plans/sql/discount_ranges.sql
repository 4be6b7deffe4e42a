WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
r AS (SELECT substr(sheet, 1, length(sheet) - length('__discount_range')) AS category, row_no,
             lower(max(CASE WHEN column_name = 'brand' THEN v END)) AS brand,
             max(CASE WHEN column_name = 'country' THEN v END) AS country,
             TRY_CAST(max(CASE WHEN column_name = 'min_discount' THEN v END) AS DOUBLE) / 100 AS min_discount,
             TRY_CAST(max(CASE WHEN column_name = 'max_discount' THEN v END) AS DOUBLE) / 100 AS max_discount
      FROM c WHERE sheet IN ('TEAM_SALE__discount_range', 'DROPSHIPMENT__discount_range', 'CARRYOVERS__discount_range',
                             'TEAMSPORT_OVERSTOCK__discount_range', 'TOTAL_CLEARANCE__discount_range', 'INDOOR_SHOES__discount_range')
      GROUP BY sheet, row_no),
byc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, brand, country ORDER BY row_no) AS rn FROM r
        WHERE country IS NOT NULL AND min_discount IS NOT NULL AND max_discount IS NOT NULL) WHERE rn = 1),
wide AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, brand ORDER BY row_no) AS rn FROM r
         WHERE country IS NULL) WHERE rn = 1)
SELECT category, brand, country, min_discount, max_discount FROM byc
UNION ALL SELECT category, brand, country, min_discount, max_discount FROM wide
