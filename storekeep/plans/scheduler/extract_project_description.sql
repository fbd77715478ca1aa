SELECT reply_id, site_id, project_name, captured_at, {{markup_text}} AS project_desc
FROM (
    SELECT *, array_to_string(regexp_extract_all(
        page, '(?is)<p(?:\s[^>]*?)?\sid\s*=\s*["'']?(?-i:project-description)[^>]*>(.*?)</p\s*>', 1), ' ') AS markup
    FROM {{visible_pages}} WHERE kind = 'project_page' AND project_name IS NOT NULL
)
