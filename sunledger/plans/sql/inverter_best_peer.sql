WITH hourly AS (
    SELECT gateway_id, serial_number, time_bucket(INTERVAL 1 HOUR, period_end_time) AS hour_start,
        sum(joules_produced) / sum(seconds) AS watts
    FROM powered GROUP BY ALL
), best AS (
    SELECT gateway_id, a.serial_number, b.serial_number AS peer_serial, count(*) AS n_hours,
        corr(a.watts, b.watts) AS correlation
    FROM hourly a JOIN hourly b USING (gateway_id, hour_start)
    WHERE a.serial_number <> b.serial_number
    GROUP BY gateway_id, a.serial_number, b.serial_number
    HAVING n_hours >= 12 AND min(a.watts) < max(a.watts) AND min(b.watts) < max(b.watts)
    QUALIFY correlation >= max(correlation) OVER (PARTITION BY gateway_id, a.serial_number) - 1e-9
)
SELECT * FROM best
QUALIFY peer_serial = min(peer_serial) OVER (PARTITION BY gateway_id, serial_number)
