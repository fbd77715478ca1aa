-- Each waiter with every session that a chain of waits leads it to, and the length of the shortest such chain.
WITH RECURSIVE waits AS {{session_waits}},
chains (site_id, sampled_at, waiter, holder, depth) USING KEY (site_id, sampled_at, waiter, holder) AS (
    SELECT *, 1 FROM waits
    UNION ALL
    SELECT DISTINCT c.site_id, c.sampled_at, c.waiter, w.holder, c.depth + 1
    FROM chains c
    JOIN waits w ON w.site_id = c.site_id AND w.sampled_at = c.sampled_at AND w.waiter = c.holder
    ANTI JOIN recurring.chains known
        ON known.site_id = c.site_id AND known.sampled_at = c.sampled_at
       AND known.waiter = c.waiter AND known.holder = w.holder
)
SELECT * FROM chains
