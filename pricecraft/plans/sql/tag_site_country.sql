WITH c AS (SELECT sheet, row_no, column_name, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS v FROM settings_cells),
s AS (SELECT DISTINCT v AS site FROM c WHERE sheet = 'relevant_competitors' AND v IS NOT NULL),
x AS (SELECT site, lower(regexp_extract(site, '(\.[^.]*)$', 1)) AS suffix FROM s)
SELECT site, CASE WHEN suffix = '.com' THEN 'EU' WHEN suffix = '.uk' THEN 'GB'
  WHEN suffix IN ('.cz','.sk','.de','.es','.fr','.ro','.hu','.it','.at','.hr','.nl','.be','.dk','.se','.ie','.pl','.pt','.fi','.si','.bg','.gr','.no','.ch')
  THEN upper(substr(suffix, 2)) ELSE 'NOT FOUND' END AS site_country FROM x
