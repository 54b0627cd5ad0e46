WITH steps AS (
    SELECT gateway_id,
        lag(poll_time) OVER (PARTITION BY gateway_id ORDER BY poll_time) AS gap_start,
        poll_time AS gap_end
    FROM polls WHERE payload IS NOT NULL AND poll_time IS NOT NULL
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    (
        SELECT count(*) FROM polls p
        WHERE p.gateway_id = s.gateway_id AND poll_time > gap_start AND poll_time < gap_end
    ) AS n_bad_polls
FROM steps s
WHERE gap_end > gap_start + INTERVAL 5 MINUTES
