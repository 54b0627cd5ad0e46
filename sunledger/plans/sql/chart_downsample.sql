SELECT serial_number, period_end_time,
    time_bucket(INTERVAL 6 HOURS, period_end_time) AS bucket_start, watts
FROM powered
WINDOW bucket AS (PARTITION BY serial_number, bucket_start)
QUALIFY 1 IN (
    row_number() OVER (bucket ORDER BY micros),
    row_number() OVER (bucket ORDER BY micros DESC),
    row_number() OVER (bucket ORDER BY watts, micros),
    row_number() OVER (bucket ORDER BY watts DESC, micros)
)
