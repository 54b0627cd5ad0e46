WITH measured AS (
    SELECT *, [ac_voltage_mv, dc_voltage_mv, dc_current_ma, inverter_temperature_celsius] AS sensors
    FROM reading_archive
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY period_end_time)
        - row_number() OVER (PARTITION BY serial_number, sensors ORDER BY period_end_time) AS run
    FROM measured
)
SELECT serial_number, min(period_end_time) AS first_end, max(period_end_time) AS last_end,
    count(*) AS n_readings, sum(joules_produced)::BIGINT AS joules
FROM numbered
GROUP BY serial_number, sensors, run
HAVING n_readings >= 4
