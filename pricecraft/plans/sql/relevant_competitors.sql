WITH c AS (SELECT upper(column_name) AS country_code,
                  replace(replace(replace(replace(lower(nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '')),
                          'https:', ''), 'http:', ''), '//', ''), 'www', '') AS s
           FROM settings_cells WHERE sheet = 'relevant_competitors'),
p AS (SELECT country_code, string_split(s, '.') AS parts FROM c WHERE s IS NOT NULL)
SELECT DISTINCT country_code, CASE WHEN len(parts) = 1 THEN parts[1] ELSE parts[len(parts) - 1] END AS site FROM p
