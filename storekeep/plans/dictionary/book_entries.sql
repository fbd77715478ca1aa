SELECT *, count(*) OVER (PARTITION BY site_id, book, table_name) AS copies
FROM {{named_rows}}
WHERE table_name IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY site_id, book, table_name)
