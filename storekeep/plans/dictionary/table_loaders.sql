SELECT site_id, table_name, principal,
       regexp_replace(schedule_name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS project_name
FROM {{book_entries}} WHERE book = 'manual'
