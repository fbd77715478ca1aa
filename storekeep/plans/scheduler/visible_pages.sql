SELECT *, regexp_replace(body, '(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)', '', 'g') AS page
FROM scheduler_replies WHERE http_status = 200 AND body IS NOT NULL
