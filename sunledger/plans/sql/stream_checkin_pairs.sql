SELECT gateway_id, check_in_id, min(checked_at) FILTER (status = 'in_progress') AS started_at,
    min(checked_at) FILTER (status IN ('ok', 'error')) AS finished_at,
    first(status ORDER BY checked_at, status) FILTER (status IN ('ok', 'error')) AS status,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1000000 AS run_seconds
FROM run_checkins
GROUP BY gateway_id, check_in_id
