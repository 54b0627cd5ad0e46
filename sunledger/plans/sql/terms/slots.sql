-- Each minute of each gateway, with the status of the first run that started in it.
WITH minutes AS (
    SELECT gateway_id, TIMESTAMPTZ '2026-02-01 02:00:00+00' AS now,
        unnest(generate_series(
            date_trunc('minute', min(started_at)), now, INTERVAL 1 MINUTE
        )) AS slot
    FROM runs GROUP BY gateway_id
), first_runs AS (
    SELECT *, date_trunc('minute', started_at) AS slot FROM runs
    QUALIFY row_number() OVER (PARTITION BY gateway_id, slot ORDER BY started_at, check_in_id) = 1
)
SELECT gateway_id, slot, check_in_id,
    CASE
        WHEN check_in_id IS NULL AND now > slot + INTERVAL 5 MINUTES THEN 'missed'
        WHEN coalesce(finished_at, now) > started_at + INTERVAL 10 MINUTES THEN 'timeout'
        ELSE coalesce(status, 'pending')
    END AS status
FROM minutes LEFT JOIN first_runs USING (gateway_id, slot)
