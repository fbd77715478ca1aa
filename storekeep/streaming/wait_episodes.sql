WITH polls AS (
    SELECT site_id, pid, relation, sampled_at,
           sampled_at - lag(sampled_at) OVER (PARTITION BY site_id, pid, relation ORDER BY sampled_at) AS pause
    FROM lock_samples WHERE NOT granted AND pid IS NOT NULL AND relation IS NOT NULL
    GROUP BY site_id, pid, relation, sampled_at
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 3 MINUTE)
              OVER (PARTITION BY site_id, pid, relation ORDER BY sampled_at) AS episode
    FROM polls
)
SELECT site_id, pid, relation, min(sampled_at) AS first_seen, max(sampled_at) AS last_seen, count(*) AS polls,
       last_seen - first_seen >= INTERVAL 10 MINUTE AS long_wait
FROM numbered GROUP BY site_id, pid, relation, episode
