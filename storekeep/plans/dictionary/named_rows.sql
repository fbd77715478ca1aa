SELECT *, nullif(regexp_replace(
    CASE WHEN name_cell ILIKE '%hyperlink%'
         THEN regexp_replace(lower(string_split(name_cell, ',')[2]), '["'')]', '', 'g') ELSE name_cell END,
    '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS table_name
FROM dictionary_rows
