SELECT serial_number, period_end_time,
    period_duration, joules_produced, ac_voltage_mv, alternative_current AS ac_current_ma,
    dc_voltage_mv, dc_current_ma,
    ac_frequency_mhz, inverter_temperature_celsius, power_conversion_error_seconds,
    power_conversion_max_error_cycles, flags, watt_hours_today, year, month
FROM inverter_rows
ANTI JOIN archived USING (serial_number, period_end_time)
ANTI JOIN valid_rows USING (serial_number, period_end_time)
WHERE reasons = 'ac_current_ma' AND alternative_current IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY serial_number, period_end_time ORDER BY poll_order) = 1
