WITH table_rows AS (
    SELECT site_id, captured_at, reply_id, unnest(found) AS table_row, generate_subscripts(found, 1)::INT - 1 AS pos
    FROM (SELECT *, regexp_extract_all(page, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS found
          FROM {{visible_pages}} WHERE kind = 'schedule_page')
), picked AS (
    SELECT site_id, captured_at, reply_id, pos, unnest([3, 7]) AS cell_no, unnest([cells[3], cells[7]]) AS markup
    FROM (SELECT *, regexp_extract_all(table_row, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1) AS cells FROM table_rows)
    WHERE len(cells) > 0
)
SELECT site_id, captured_at, reply_id, pos,
       max(text) FILTER (cell_no = 3) AS flow_id, max(text) FILTER (cell_no = 7) AS next_start
FROM (SELECT *, {{markup_text}} AS text FROM picked)
GROUP BY ALL
