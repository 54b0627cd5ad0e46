SELECT serial_number, created, period_end_time, gateway_id, poll_time,
    CASE
        WHEN period_end_time < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'unset'
        WHEN period_end_time > poll_time + INTERVAL 300 SECONDS THEN 'future'
        WHEN created <> epoch(period_end_time) THEN 'restamped'
    END AS fault
FROM normalised
WHERE fault IS NOT NULL
