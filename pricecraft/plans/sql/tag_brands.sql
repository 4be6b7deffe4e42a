WITH b AS (SELECT DISTINCT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand FROM style_master WHERE brand IS NOT NULL),
n AS (SELECT DISTINCT name FROM articles WHERE name IS NOT NULL),
hit AS (SELECT n.name, min(b.brand) AS brand FROM n JOIN b ON b.brand <> '' AND contains(lower(n.name), b.brand) GROUP BY n.name),
t AS (SELECT n.name, coalesce(hit.brand,
        split_part(regexp_replace(regexp_replace(n.name, 'wmns', '', 'gi'), '^\s+|\s+$', '', 'g'), ' ', 1)) AS tag
      FROM n LEFT JOIN hit ON n.name = hit.name)
SELECT name, upper(substr(tag, 1, 1)) || lower(substr(tag, 2)) AS brand_tag FROM t
