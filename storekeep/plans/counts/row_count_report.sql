WITH daily AS (
    SELECT * FROM count_history WHERE table_cnt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, table_name, statistics_date
        ORDER BY create_time DESC NULLS LAST, table_cnt DESC, table_desc DESC NULLS LAST) = 1
), compared AS (
    SELECT d.*, coalesce(p.table_cnt, 0) AS previous_cnt
    FROM daily d
    LEFT JOIN daily p
        ON p.site_id = d.site_id AND p.table_name = d.table_name AND p.statistics_date = d.statistics_date - 1
), lines AS (
    SELECT *, concat(table_desc, '(', table_name, ') rows=', table_cnt, ' ratio=',
                     {{exact_ratio}}::DECIMAL(30, 0) * 0.0001) AS line
    FROM compared
)
SELECT site_id, statistics_date, count(*) AS table_count,
       'Row counts ' || statistics_date || chr(10) || string_agg(line, chr(10) ORDER BY table_name) AS message,
       to_json({msgtype: 'text', text: {content: message}, "at": {atMobiles: [], isAtAll: false}})::VARCHAR AS payload
FROM lines GROUP BY site_id, statistics_date
