WITH copies AS (
    SELECT gateway_id, source_file,
        poll_order = min(poll_order) OVER (PARTITION BY gateway_id, serial_number, created) AS fresh
    FROM valid_rows
)
SELECT gateway_id, time_bucket(INTERVAL 1 HOUR, poll_time) AS hour_start,
    count(DISTINCT source_file) AS n_polls, count(fresh) AS n_copies,
    count(*) FILTER (fresh) AS n_fresh,
    n_polls - count(DISTINCT source_file) FILTER (fresh) AS n_idle_polls,
    (n_copies - n_fresh) / nullif(n_copies, 0) AS repeat_share
FROM polls LEFT JOIN copies USING (gateway_id, source_file)
WHERE poll_time IS NOT NULL
GROUP BY gateway_id, hour_start
