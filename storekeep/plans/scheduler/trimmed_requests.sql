SELECT site_id, list_name,
       regexp_replace(entry, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS project_name,
       regexp_replace(job_id, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS job_id
FROM name_lists WHERE entry IS NOT NULL
