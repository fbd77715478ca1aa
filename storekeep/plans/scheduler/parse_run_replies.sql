SELECT reply_id, pos, site_id, flow_id, (doc ->> 'projectId')::BIGINT AS project_id,
       (run ->> 'execId')::BIGINT AS exec_id, run ->> 'submitUser' AS submit_user, run ->> 'status' AS status,
       (run ->> 'submitTime')::BIGINT AS submit_time, (run ->> 'startTime')::BIGINT AS start_time,
       (run ->> 'endTime')::BIGINT AS end_time
FROM (
    SELECT *, unnest(doc -> '$.executions[*]') AS run, generate_subscripts(doc -> '$.executions[*]', 1)::INT - 1 AS pos
    FROM {{json_replies}} WHERE kind = 'executions'
)
