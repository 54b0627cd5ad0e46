SELECT serial_number, period_end_time,
    CASE
        WHEN b.year IS NULL THEN 'only_archive'
        WHEN a.year IS NULL THEN 'only_bucket'
        ELSE 'changed'
    END AS kind,
    nullif(concat_ws(',',
        CASE WHEN a.ac_current_ma <> b.ac_current_ma THEN 'ac_current_ma' END,
        CASE WHEN a.ac_frequency_mhz <> b.ac_frequency_mhz THEN 'ac_frequency_mhz' END,
        CASE WHEN a.ac_voltage_mv <> b.ac_voltage_mv THEN 'ac_voltage_mv' END,
        CASE WHEN a.dc_current_ma <> b.dc_current_ma THEN 'dc_current_ma' END,
        CASE WHEN a.dc_voltage_mv <> b.dc_voltage_mv THEN 'dc_voltage_mv' END,
        CASE WHEN a.flags <> b.flags THEN 'flags' END,
        CASE WHEN a.inverter_temperature_celsius <> b.inverter_temperature_celsius
            THEN 'inverter_temperature_celsius' END,
        CASE WHEN a.joules_produced <> b.joules_produced THEN 'joules_produced' END,
        CASE WHEN a.month <> b.month THEN 'month' END,
        CASE WHEN a.period_duration <> b.period_duration THEN 'period_duration' END,
        CASE WHEN a.power_conversion_error_seconds <> b.power_conversion_error_seconds
            THEN 'power_conversion_error_seconds' END,
        CASE WHEN a.power_conversion_max_error_cycles <> b.power_conversion_max_error_cycles
            THEN 'power_conversion_max_error_cycles' END,
        CASE WHEN a.watt_hours_today <> b.watt_hours_today THEN 'watt_hours_today' END,
        CASE WHEN a.year <> b.year THEN 'year' END
    ), '') AS changed_columns
FROM archived a FULL JOIN bucket_readings b USING (serial_number, period_end_time)
WHERE kind <> 'changed' OR changed_columns IS NOT NULL
