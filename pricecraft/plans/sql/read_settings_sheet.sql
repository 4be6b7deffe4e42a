WITH c AS (SELECT sheet, row_no, column_name,
                  nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS cell_value FROM settings_cells)
SELECT * FROM c WHERE sheet IN (SELECT sheet FROM c WHERE cell_value IS NOT NULL)
