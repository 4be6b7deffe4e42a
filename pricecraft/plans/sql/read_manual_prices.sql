WITH lines AS (SELECT received_at, file_name, unnest(string_split_regex(content, '\r?\n')) AS line, generate_subscripts(string_split_regex(content, '\r?\n'), 1) AS n
               FROM manual_price_files),
     kept AS (SELECT *, regexp_extract_all(';' || line, ';("([^"]|"")*"|[^;]*)', 1) AS f FROM lines WHERE trim(line) <> ''),
     heads AS (SELECT file_name, arg_min(f, n) AS head, min(n) AS first_line FROM kept GROUP BY file_name),
     r AS (SELECT received_at, kept.file_name, n, trim(trim(f[list_position(head, 'material_number')], '"')) AS material_number,
                  trim(trim(f[list_position(head, 'list_price_eur')], '"')) AS price
           FROM kept JOIN heads USING (file_name) WHERE n > first_line),
     p AS (SELECT *, row_number() OVER (PARTITION BY material_number ORDER BY received_at DESC, file_name DESC, n DESC) AS rn
           FROM r WHERE material_number <> '' AND regexp_full_match(price, '[0-9]+([.,][0-9]+)?'))
SELECT material_number, replace(price, ',', '.')::DOUBLE AS list_price_eur FROM p WHERE rn = 1
