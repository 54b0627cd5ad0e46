WITH snapshots AS (
    SELECT gateway_id, poll_time, list(DISTINCT serial_number) AS serials
    FROM devices WHERE poll_time IS NOT NULL AND serial_number IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT *, lag(poll_time) OVER gateway AS previous_poll_time,
        lag(serials) OVER gateway AS earlier
    FROM snapshots WINDOW gateway AS (PARTITION BY gateway_id ORDER BY poll_time)
)
SELECT gateway_id, poll_time, serial_number,
    CASE WHEN list_contains(serials, serial_number) THEN 'joined' ELSE 'left' END AS change,
    previous_poll_time
FROM (SELECT *, unnest(list_distinct(list_concat(serials, earlier))) AS serial_number FROM pairs)
WHERE list_contains(serials, serial_number) <> list_contains(earlier, serial_number)
