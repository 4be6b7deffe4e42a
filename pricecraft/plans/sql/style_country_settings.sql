WITH cat AS (SELECT * FROM catalog_snapshot WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM catalog_snapshot)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY style ORDER BY category DESC NULLS LAST,
         product_name DESC NULLS LAST, brand DESC NULLS LAST) AS rn FROM cat) WHERE rn = 1),
d AS (SELECT style, 'AT' AS country_code, AT__discount AS d, AT__auto_pricing AS a FROM last
      UNION ALL SELECT style, 'FR', FR__discount, FR__auto_pricing FROM last
      UNION ALL SELECT style, 'DE', DE__discount, DE__auto_pricing FROM last
      UNION ALL SELECT style, 'CH', CH__discount, CH__auto_pricing FROM last
      UNION ALL SELECT style, 'GB', GB__discount, GB__auto_pricing FROM last)
SELECT style, country_code, TRY_CAST(regexp_replace(d, '^\s+|\s+$', '', 'g') AS DOUBLE) / 100 AS manual_discount,
       a AS auto_pricing FROM d
