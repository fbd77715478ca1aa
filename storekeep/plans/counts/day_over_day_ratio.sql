WITH daily AS {{latest_count_per_day}}
SELECT *, {{exact_ratio}} / 10000 AS ratio
FROM (
    SELECT d.site_id, d.table_name, d.statistics_date, d.table_cnt, coalesce(p.table_cnt, 0) AS previous_cnt
    FROM daily d
    LEFT JOIN daily p
        ON p.site_id = d.site_id AND p.table_name = d.table_name AND p.statistics_date = d.statistics_date - 1
)
