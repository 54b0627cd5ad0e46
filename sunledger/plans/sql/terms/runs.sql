-- Runs as known at the time of the snapshot.
SELECT gateway_id, check_in_id, min(checked_at) AS started_at,
    min(checked_at) FILTER (status IN ('ok', 'error')) AS finished_at,
    first(status ORDER BY checked_at, status) FILTER (status IN ('ok', 'error')) AS status
FROM run_checkins
WHERE checked_at <= TIMESTAMPTZ '2026-02-01 02:00:00+00'
GROUP BY gateway_id, check_in_id
