WITH kept AS (
    SELECT gateway_id, poll_time FROM raw_polls
    UNION
    SELECT gateway_id, poll_time FROM named_files
)
SELECT gateway_id, check_in_id, started_at, finished_at,
    (SELECT max(poll_time) FROM kept k WHERE k.gateway_id = r.gateway_id AND poll_time < started_at)
        AS previous_poll
FROM runs r
WHERE status = 'ok' AND NOT EXISTS (
    SELECT 1 FROM kept k
    WHERE k.gateway_id = r.gateway_id
        AND poll_time BETWEEN started_at - INTERVAL 1 SECOND AND finished_at + INTERVAL 1 SECOND
)
