WITH paired AS (
    SELECT s.site_id, s.row_no, s.table_name, m.row_no IS NOT NULL AS matched, s.serial_number, s.layer,
           s.table_comment, coalesce(m.book, s.book) AS cells_book, coalesce(m.row_no, s.row_no) AS cells_row
    FROM {{named_rows}} AS s
    LEFT JOIN {{book_entries}} AS m ON m.book = 'manual' AND m.site_id = s.site_id AND m.table_name = s.table_name
    WHERE s.book = 'script'
)
SELECT paired.* EXCLUDE (cells_book, cells_row),
       category, table_type, schedule_frequency, schedule_name, script_name, script_dir, online_time, collect_flg,
       principal, source_table, source_table_comment, incremental_flg, remark
FROM paired JOIN dictionary_rows c ON c.site_id = paired.site_id AND c.book = cells_book AND c.row_no = cells_row
