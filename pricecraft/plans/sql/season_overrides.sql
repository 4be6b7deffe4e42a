WITH c AS (SELECT row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v
           FROM settings_cells WHERE sheet = 'season_overrides'),
s AS (SELECT row_no, v AS raw_style FROM c WHERE column_name = 'style' AND v IS NOT NULL),
f1 AS (SELECT row_no, lower(raw_style) AS style,
              row_number() OVER (PARTITION BY raw_style ORDER BY row_no) AS rn FROM s),
f2 AS (SELECT row_no, style, row_number() OVER (PARTITION BY style ORDER BY row_no) AS rn FROM f1 WHERE rn = 1),
w AS (SELECT row_no, split_part(column_name, '__', 1) AS country, v FROM c WHERE column_name LIKE '%\_\_season\_weeks' ESCAPE '\'),
j AS (SELECT f2.style, w.row_no, w.country, w.v FROM f2 JOIN w ON f2.row_no = w.row_no WHERE f2.rn = 1)
SELECT style, country, TRY_CAST(v AS DOUBLE) AS season_weeks FROM j
WHERE row_no NOT IN (SELECT row_no FROM j WHERE v IS NULL)
