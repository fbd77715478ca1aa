SELECT site_id, status, status_label, outcome, count(*) AS runs FROM {{labelled_runs}} GROUP BY ALL
