SELECT site_id, table_name, statistics_date, table_cnt, create_time FROM count_history
QUALIFY row_number() OVER (
    PARTITION BY site_id, table_name, statistics_date
    ORDER BY create_time DESC NULLS LAST, table_cnt DESC NULLS LAST) = 1
