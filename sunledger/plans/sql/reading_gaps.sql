SELECT serial_number, lag(period_end_time) OVER series AS gap_start,
    period_end_time - to_microseconds(greatest(period_duration, 0)) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    greatest(3600 * (watt_hours_today - lag(watt_hours_today) OVER series) - joules_produced, 0)
        AS missing_joules
FROM local_readings
WINDOW series AS (PARTITION BY serial_number ORDER BY period_end_time)
QUALIFY local_date = lag(local_date) OVER series AND gap_end > gap_start + INTERVAL 60 SECONDS
