WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
b AS (SELECT row_no, lower(v) AS brand FROM c WHERE sheet = 'brand_max_discounts' AND column_name = 'brand' AND v IS NOT NULL),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY brand ORDER BY row_no DESC) AS rn FROM b) WHERE rn = 1)
SELECT k.brand, split_part(c.column_name, '__', 1) AS country, coalesce(TRY_CAST(c.v AS DOUBLE), 0) / 100 AS max_discount
FROM k JOIN c ON c.sheet = 'brand_max_discounts' AND c.row_no = k.row_no AND c.column_name LIKE '%\_\_max_discount' ESCAPE '\'
