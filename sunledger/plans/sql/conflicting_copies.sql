SELECT serial_number, created, count(*) AS n_copies,
    count(DISTINCT (period_end_time,
    period_duration, joules_produced, ac_voltage_mv, ac_current_ma, dc_voltage_mv, dc_current_ma,
    ac_frequency_mhz, inverter_temperature_celsius, power_conversion_error_seconds,
    power_conversion_max_error_cycles, flags, watt_hours_today)) AS n_versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT ac_current_ma) > 1 THEN 'ac_current_ma' END,
        CASE WHEN count(DISTINCT ac_frequency_mhz) > 1 THEN 'ac_frequency_mhz' END,
        CASE WHEN count(DISTINCT ac_voltage_mv) > 1 THEN 'ac_voltage_mv' END,
        CASE WHEN count(DISTINCT dc_current_ma) > 1 THEN 'dc_current_ma' END,
        CASE WHEN count(DISTINCT dc_voltage_mv) > 1 THEN 'dc_voltage_mv' END,
        CASE WHEN count(DISTINCT flags) > 1 THEN 'flags' END,
        CASE WHEN count(DISTINCT inverter_temperature_celsius) > 1
            THEN 'inverter_temperature_celsius' END,
        CASE WHEN count(DISTINCT joules_produced) > 1 THEN 'joules_produced' END,
        CASE WHEN count(DISTINCT period_duration) > 1 THEN 'period_duration' END,
        CASE WHEN count(DISTINCT period_end_time) > 1 THEN 'period_end_time' END,
        CASE WHEN count(DISTINCT power_conversion_error_seconds) > 1
            THEN 'power_conversion_error_seconds' END,
        CASE WHEN count(DISTINCT power_conversion_max_error_cycles) > 1
            THEN 'power_conversion_max_error_cycles' END,
        CASE WHEN count(DISTINCT watt_hours_today) > 1 THEN 'watt_hours_today' END
    ) AS differing_columns
FROM valid_rows
GROUP BY serial_number, created
HAVING n_versions >= 2
