SELECT serial_number, period_end_time, watts,
    sum(joules_produced) OVER last_hour / sum(seconds) OVER last_hour AS watts_1h,
    CASE WHEN micros - lag(micros) OVER series <= 3600000000
        THEN (watts - lag(watts) OVER series) / ((micros - lag(micros) OVER series) / 60000000)
    END AS ramp_watts_per_minute
FROM powered
WINDOW series AS (PARTITION BY serial_number ORDER BY micros),
    last_hour AS (PARTITION BY serial_number ORDER BY micros RANGE 3599999999 PRECEDING)
