WITH layered AS (
    SELECT site_id, book, row_no, split_part(serial_number, '_', 1) AS layer
    FROM dictionary_rows WHERE serial_number IS NOT NULL
), spans AS (
    SELECT site_id, book, layer, min(row_no) AS first_row, max(row_no) AS last_row, count(*) AS row_count
    FROM layered GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM layered r
           WHERE r.site_id = s.site_id AND r.book = s.book AND r.layer <> s.layer
             AND r.row_no BETWEEN s.first_row AND s.last_row) AS foreign_rows
FROM spans s
