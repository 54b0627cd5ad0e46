SELECT serial_number, local_date, count(*) AS n_readings, sum(joules_produced) / 3600 AS energy_wh,
    max(joules_produced / (nullif(period_duration, 0) / 1000000)) FILTER (period_duration > 0)
        AS peak_watts,
    min(period_end_time) AS first_end, max(period_end_time) AS last_end
FROM local_readings
GROUP BY ALL
