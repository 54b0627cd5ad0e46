-- Inverter rows with their month and the columns that make them invalid.
SELECT *,
    year(period_end_time AT TIME ZONE 'UTC')::INTEGER AS year,
    month(period_end_time AT TIME ZONE 'UTC')::INTEGER AS month,
    concat_ws(',',
        CASE WHEN ac_current_ma IS NULL THEN 'ac_current_ma' END,
        CASE WHEN ac_frequency_mhz IS NULL THEN 'ac_frequency_mhz' END,
        CASE WHEN ac_voltage_mv IS NULL THEN 'ac_voltage_mv' END,
        CASE WHEN created IS NULL THEN 'created' END,
        CASE WHEN dc_current_ma IS NULL THEN 'dc_current_ma' END,
        CASE WHEN dc_voltage_mv IS NULL THEN 'dc_voltage_mv' END,
        CASE WHEN flags IS NULL THEN 'flags' END,
        CASE WHEN inverter_temperature_celsius IS NULL THEN 'inverter_temperature_celsius' END,
        CASE WHEN joules_produced IS NULL THEN 'joules_produced' END,
        CASE WHEN period_duration IS NULL THEN 'period_duration' END,
        CASE WHEN period_end_time IS NULL THEN 'period_end_time' END,
        CASE WHEN power_conversion_error_seconds IS NULL THEN 'power_conversion_error_seconds' END,
        CASE WHEN power_conversion_max_error_cycles IS NULL
            THEN 'power_conversion_max_error_cycles' END,
        CASE WHEN serial_number IS NULL THEN 'serial_number' END,
        CASE WHEN watt_hours_today IS NULL THEN 'watt_hours_today' END
    ) AS reasons
FROM typed_rows
