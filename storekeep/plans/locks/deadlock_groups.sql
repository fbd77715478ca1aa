WITH reach AS {{wait_chains}}
SELECT site_id, sampled_at, there.waiter AS pid, min(there.holder) AS group_pid, count(*) AS group_size
FROM reach there JOIN reach back USING (site_id, sampled_at)
WHERE back.waiter = there.holder AND back.holder = there.waiter
GROUP BY ALL
