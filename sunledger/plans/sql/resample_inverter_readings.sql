WITH pairs AS (
    SELECT serial_number, micros, watts, inverter_temperature_celsius::DOUBLE AS celsius,
        lag(micros) OVER series AS micros_0, lag(watts) OVER series AS watts_0,
        lag(inverter_temperature_celsius::DOUBLE) OVER series AS celsius_0
    FROM powered WINDOW series AS (PARTITION BY serial_number ORDER BY micros)
), ticks AS (
    SELECT *, unnest(range(
        (floor(micros_0 / 900000000)::BIGINT + 1) * 900000000, micros, 900000000
    )) AS tick
    FROM pairs WHERE micros - micros_0 <= 7200000000
)
SELECT serial_number, make_timestamptz(tick) AS grid_time,
    watts_0 + (watts - watts_0) * ((tick - micros_0) / (micros - micros_0)) AS watts,
    celsius_0 + (celsius - celsius_0) * ((tick - micros_0) / (micros - micros_0))
        AS temperature_celsius,
    (micros - micros_0) // 1000000 AS span_seconds
FROM ticks
UNION ALL
SELECT serial_number, make_timestamptz(micros), watts, celsius, 0
FROM pairs WHERE micros % 900000000 = 0
