SELECT DISTINCT site_id, sampled_at, w.pid AS waiter, h.pid AS holder
FROM lock_samples w JOIN lock_samples h USING (site_id, sampled_at, relation)
WHERE NOT w.granted AND h.granted AND w.pid <> h.pid
