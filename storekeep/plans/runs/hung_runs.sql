WITH usual AS (
    SELECT site_id, project_name, flow_id, list_sort(list(end_time - start_time))[(count(*) + 1) // 2] AS usual_ms
    FROM execution_flows WHERE status = 50 AND start_time >= 0 AND end_time >= start_time
    GROUP BY site_id, project_name, flow_id
)
SELECT exec_id, site_id, project_name, flow_id, epoch_ms(TIMESTAMP '2024-04-01') - start_time AS age_ms, usual_ms
FROM execution_flows LEFT JOIN usual USING (site_id, project_name, flow_id)
WHERE status = 30 AND start_time >= 0 AND age_ms > coalesce(3 * usual_ms, 24 * 3600 * 1000)
