SELECT serial_number, period_end_time,
    TRY_CAST(joules_produced AS UINTEGER)::BIGINT AS joules_produced,
    TRY_CAST(ac_voltage_mv AS UINTEGER)::BIGINT AS ac_voltage_mv,
    TRY_CAST(ac_current_ma AS UINTEGER)::BIGINT AS ac_current_ma,
    TRY_CAST(dc_voltage_mv AS UINTEGER)::BIGINT AS dc_voltage_mv,
    TRY_CAST(dc_current_ma AS UINTEGER)::BIGINT AS dc_current_ma,
    TRY_CAST(ac_frequency_mhz AS UINTEGER)::BIGINT AS ac_frequency_mhz,
    TRY_CAST(inverter_temperature_celsius AS TINYINT) AS inverter_temperature_celsius,
    TRY_CAST(power_conversion_error_seconds AS INTEGER) AS power_conversion_error_seconds,
    TRY_CAST(power_conversion_max_error_cycles AS INTEGER) AS power_conversion_max_error_cycles,
    TRY_CAST(flags AS UBIGINT)::DECIMAL(20, 0) AS flags,
    TRY_CAST(watt_hours_today AS USMALLINT)::INTEGER AS watt_hours_today
FROM staged_readings
