WITH polls AS (
    SELECT site_id, relation, count(DISTINCT pid) AS waiters
    FROM lock_samples WHERE NOT granted AND pid IS NOT NULL GROUP BY site_id, relation, sampled_at
), totals AS (
    SELECT polls.site_id, table_id, schema_name || '.' || t.table_name AS table_name,
           count(*) AS snapshots, sum(waiters)::BIGINT AS waits, max(waiters) AS max_waiters
    FROM polls JOIN catalog_tables t ON table_id = relation GROUP BY ALL
)
SELECT site_id,
       row_number() OVER (PARTITION BY site_id ORDER BY snapshots DESC, waits DESC, table_id)::INT AS table_rank,
       * EXCLUDE (site_id)
FROM totals QUALIFY table_rank <= 10
