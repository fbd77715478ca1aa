WITH shapes AS (
    SELECT site_id,
           trim(lower(current_query).regexp_replace('''[^'']*''', '?', 'g').regexp_replace('[0-9]+', '?', 'g')
                                    .regexp_replace('[\t-\r ]+', ' ', 'g'), ' ') AS shape
    FROM session_samples WHERE NOT starts_with(current_query, '<IDLE>')
)
SELECT site_id, shape, sum(count(*)) OVER (PARTITION BY site_id)::BIGINT AS site_samples, count(*) AS samples_estimate
FROM shapes GROUP BY site_id, shape
QUALIFY 100 * samples_estimate >= site_samples
