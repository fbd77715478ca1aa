WITH daily AS (
    SELECT * FROM count_history WHERE table_cnt >= 0
    QUALIFY row_number() OVER (
        PARTITION BY site_id, table_name, statistics_date ORDER BY create_time DESC NULLS LAST, table_cnt DESC) = 1
), compared AS (
    SELECT site_id, table_name, d.statistics_date, d.table_cnt,
           list_sort(list(p.table_cnt))[(count(*) + 1) // 2] AS baseline, count(*)::INT AS baseline_days
    FROM daily d JOIN daily p USING (site_id, table_name)
    WHERE d.statistics_date - p.statistics_date BETWEEN 1 AND 7
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, CASE WHEN table_cnt = 0 AND baseline > 0 THEN 'emptied'
               WHEN table_cnt < 0.5 * baseline THEN 'drop'
               WHEN table_cnt > 1.5 * baseline THEN 'spike' END AS anomaly
FROM compared WHERE anomaly IS NOT NULL
