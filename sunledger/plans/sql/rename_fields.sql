SELECT gateway_id, source_file, device_id, channel, serial_number,
    endDate AS period_end_time,
    duration AS period_duration,
    joulesProduced AS joules_produced,
    acVoltageINmV AS ac_voltage_mv,
    acCurrentInmA AS ac_current_ma,
    dcVoltageINmV AS dc_voltage_mv,
    dcCurrentINmA AS dc_current_ma,
    acFrequencyINmHz AS ac_frequency_mhz,
    channelTemp AS inverter_temperature_celsius,
    pwrConvErrSecs AS power_conversion_error_seconds,
    pwrConvMaxErrCycles AS power_conversion_max_error_cycles,
    flags_hex AS flags,
    today AS watt_hours_today
FROM channels
WHERE dev_name = 'pcu'
