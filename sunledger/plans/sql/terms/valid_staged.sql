-- Valid staged rows in the archive's types, ranked from the lowest values up.
SELECT * EXCLUDE (faults) REPLACE (
        inverter_temperature_celsius::TINYINT AS inverter_temperature_celsius,
        power_conversion_error_seconds::INTEGER AS power_conversion_error_seconds,
        power_conversion_max_error_cycles::INTEGER AS power_conversion_max_error_cycles,
        watt_hours_today::INTEGER AS watt_hours_today
    ),
    year(period_end_time AT TIME ZONE 'UTC')::INTEGER AS year,
    month(period_end_time AT TIME ZONE 'UTC')::INTEGER AS month,
    row_number() OVER (ORDER BY
    period_duration, joules_produced, ac_voltage_mv, ac_current_ma, dc_voltage_mv, dc_current_ma,
    ac_frequency_mhz, inverter_temperature_celsius, power_conversion_error_seconds,
    power_conversion_max_error_cycles, flags, watt_hours_today, gateway_id, site_id) AS lowness
FROM judged_staged
WHERE faults = ''
