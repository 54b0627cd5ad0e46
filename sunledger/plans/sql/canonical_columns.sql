SELECT serial_number, period_end_time,
    period_duration, joules_produced, ac_voltage_mv, ac_current_ma, dc_voltage_mv, dc_current_ma,
    ac_frequency_mhz, inverter_temperature_celsius, power_conversion_error_seconds,
    power_conversion_max_error_cycles, flags, watt_hours_today, year, month
FROM valid_rows
