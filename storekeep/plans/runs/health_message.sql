-- The alert text for the enclosing query's row of counts.
SELECT concat_ws(chr(10),
    '[site ' || site_id || '] ' || run_day,
    coalesce('Expected flows: ' || expected_flows, 'No schedule was captured for this day'),
    concat('Succeeded: ', succeeded, ', running: ' || nullif(running, 0), ', not succeeded: ', not_succeeded),
    'Flows that need attention:',
    failed_flows)
