-- Staged rows with their faults.
SELECT *,
    concat_ws(',',
        CASE WHEN ac_current_ma IS NULL THEN 'ac_current_ma:null' END,
        CASE WHEN ac_current_ma NOT BETWEEN 0 AND 4294967295 THEN 'ac_current_ma:range' END,
        CASE WHEN ac_frequency_mhz IS NULL THEN 'ac_frequency_mhz:null' END,
        CASE WHEN ac_frequency_mhz NOT BETWEEN 0 AND 4294967295 THEN 'ac_frequency_mhz:range' END,
        CASE WHEN ac_voltage_mv IS NULL THEN 'ac_voltage_mv:null' END,
        CASE WHEN ac_voltage_mv NOT BETWEEN 0 AND 4294967295 THEN 'ac_voltage_mv:range' END,
        CASE WHEN dc_current_ma IS NULL THEN 'dc_current_ma:null' END,
        CASE WHEN dc_current_ma NOT BETWEEN 0 AND 4294967295 THEN 'dc_current_ma:range' END,
        CASE WHEN dc_voltage_mv IS NULL THEN 'dc_voltage_mv:null' END,
        CASE WHEN dc_voltage_mv NOT BETWEEN 0 AND 4294967295 THEN 'dc_voltage_mv:range' END,
        CASE WHEN flags IS NULL THEN 'flags:null' END,
        CASE WHEN flags NOT BETWEEN 0 AND 18446744073709551615 THEN 'flags:range' END,
        CASE WHEN inverter_temperature_celsius IS NULL THEN 'inverter_temperature_celsius:null' END,
        CASE WHEN inverter_temperature_celsius NOT BETWEEN -128 AND 127
            THEN 'inverter_temperature_celsius:range' END,
        CASE WHEN joules_produced IS NULL THEN 'joules_produced:null' END,
        CASE WHEN joules_produced NOT BETWEEN 0 AND 4294967295 THEN 'joules_produced:range' END,
        CASE WHEN period_duration IS NULL THEN 'period_duration:null' END,
        CASE WHEN period_end_time IS NULL THEN 'period_end_time:null' END,
        CASE WHEN power_conversion_error_seconds IS NULL
            THEN 'power_conversion_error_seconds:null' END,
        CASE WHEN power_conversion_error_seconds NOT BETWEEN -2147483648 AND 2147483647
            THEN 'power_conversion_error_seconds:range' END,
        CASE WHEN power_conversion_max_error_cycles IS NULL
            THEN 'power_conversion_max_error_cycles:null' END,
        CASE WHEN power_conversion_max_error_cycles NOT BETWEEN -2147483648 AND 2147483647
            THEN 'power_conversion_max_error_cycles:range' END,
        CASE WHEN serial_number IS NULL THEN 'serial_number:null' END,
        CASE WHEN watt_hours_today IS NULL THEN 'watt_hours_today:null' END,
        CASE WHEN watt_hours_today NOT BETWEEN 0 AND 65535 THEN 'watt_hours_today:range' END
    ) AS faults
FROM staged_readings
