SELECT site_id, project_name, kind, doc FROM {{json_replies}}
WHERE project_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, project_name, kind ORDER BY captured_at DESC, reply_id DESC) = 1
