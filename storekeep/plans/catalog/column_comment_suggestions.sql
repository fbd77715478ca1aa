WITH located AS (
    SELECT *, lower(column_name) AS name FROM catalog_columns JOIN catalog_tables USING (table_id) WHERE ordinal >= 0
), best AS (
    SELECT site_id, name, column_comment AS suggestion, count(*) AS votes,
           sum(count(*)) OVER (PARTITION BY site_id, name)::BIGINT AS peers
    FROM located WHERE column_comment <> ''
    GROUP BY site_id, name, column_comment
    QUALIFY row_number() OVER (PARTITION BY site_id, name ORDER BY votes DESC, suggestion) = 1
)
SELECT table_id, ordinal, column_name, suggestion, votes, peers
FROM located JOIN best USING (site_id, name)
WHERE coalesce(column_comment, '') = ''
