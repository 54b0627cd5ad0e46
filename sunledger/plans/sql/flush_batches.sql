WITH RECURSIVE times AS (
    SELECT gateway_id, poll_time, coalesce(flush_minutes, 15) AS flush_minutes,
        count(DISTINCT source_file) AS n_polls,
        row_number() OVER (PARTITION BY gateway_id ORDER BY poll_time) AS place
    FROM raw_polls LEFT JOIN gateways USING (gateway_id)
    WHERE poll_time IS NOT NULL
    GROUP BY gateway_id, poll_time, flush_minutes
), spans AS (
    SELECT a.gateway_id, a.place AS opens, min(b.place) AS closes
    FROM times a LEFT JOIN times b ON a.gateway_id = b.gateway_id AND b.place > a.place
        AND round_even((epoch(b.poll_time) - epoch(a.poll_time)) / 60, 0) > a.flush_minutes
    GROUP BY ALL
), batches AS (
    SELECT *, 1::BIGINT AS batch_no FROM spans WHERE opens = 1
    UNION ALL
    SELECT s.*, b.batch_no + 1
    FROM batches b JOIN spans s ON s.gateway_id = b.gateway_id AND s.opens = b.closes + 1
)
SELECT gateway_id, batch_no, min(poll_time) AS first_poll, max(poll_time) AS last_poll,
    sum(n_polls)::BIGINT AS n_polls, closes IS NOT NULL AS flushed
FROM batches JOIN times USING (gateway_id)
WHERE place BETWEEN opens AND coalesce(closes, place)
GROUP BY ALL
