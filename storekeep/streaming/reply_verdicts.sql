SELECT reply_id, site_id, kind, captured_at::DATE AS captured_day,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN kind IN ('schedule_page', 'project_page')
                THEN CASE WHEN body ILIKE '%</html>%' THEN 'landed' ELSE 'malformed' END
            WHEN kind NOT IN ('projects', 'flows', 'schedule', 'executions', 'graph') THEN 'unknown_kind'
            WHEN reply_id IN (SELECT reply_id FROM {{json_replies}}) THEN 'landed'
            ELSE 'malformed' END AS verdict
FROM scheduler_replies
