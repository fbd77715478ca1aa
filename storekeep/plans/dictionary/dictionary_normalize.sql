WITH linked AS (
    SELECT *, split_part(coalesce(link_location, CASE WHEN name_cell ILIKE '%hyperlink%' THEN serial_number END, ''),
                         '!', 1) AS sheet
    FROM {{book_entries}}
)
SELECT site_id, book, table_name, row_no, copies, serial_number,
       coalesce(layer, split_part(serial_number, '_', 1), '') AS layer,
       CASE WHEN contains(sheet, '''') THEN sheet[2:-2] ELSE sheet END AS sheet_name
FROM linked
