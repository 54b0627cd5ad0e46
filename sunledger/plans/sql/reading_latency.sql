SELECT serial_number, period_end_time, count(DISTINCT (gateway_id, source_file)) AS n_polls,
    min(poll_time) AS first_polled, min(landed_at) AS first_landed,
    floor(epoch(first_polled) - epoch(period_end_time))::BIGINT AS poll_delay_seconds,
    floor(epoch(first_landed) - epoch(period_end_time))::BIGINT AS landing_delay_seconds
FROM valid_rows
WHERE poll_time IS NOT NULL
GROUP BY serial_number, period_end_time
