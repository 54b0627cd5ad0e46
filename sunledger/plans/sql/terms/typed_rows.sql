-- Inverter rows in the archive's types, with null for any value out of range.
SELECT gateway_id, site_id, source_file, poll_time, landed_at, device_id, channel, created,
    lifetime_joules, serial_number,
    CASE WHEN endDate BETWEEN 0 AND 253402300799 THEN to_timestamp(endDate) END AS period_end_time,
    TRY_CAST(duration AS INTEGER)::BIGINT * 1000000 AS period_duration,
    TRY_CAST(joulesProduced AS UINTEGER)::BIGINT AS joules_produced,
    TRY_CAST(acVoltageINmV AS UINTEGER)::BIGINT AS ac_voltage_mv,
    TRY_CAST(acCurrentInmA AS UINTEGER)::BIGINT AS ac_current_ma,
    TRY_CAST(dcVoltageINmV AS UINTEGER)::BIGINT AS dc_voltage_mv,
    TRY_CAST(dcCurrentINmA AS UINTEGER)::BIGINT AS dc_current_ma,
    TRY_CAST(acFrequencyINmHz AS UINTEGER)::BIGINT AS ac_frequency_mhz,
    TRY_CAST(channelTemp AS TINYINT) AS inverter_temperature_celsius,
    TRY_CAST(pwrConvErrSecs AS INTEGER) AS power_conversion_error_seconds,
    TRY_CAST(pwrConvMaxErrCycles AS INTEGER) AS power_conversion_max_error_cycles,
    CASE WHEN regexp_full_match(flags_hex, '0x[0-9a-fA-F]{1,16}')
        THEN TRY_CAST(flags_hex AS UBIGINT)::DECIMAL(20, 0) END AS flags,
    TRY_CAST(today AS USMALLINT)::INTEGER AS watt_hours_today,
    CASE WHEN acCurrentInmA IS NULL
        THEN TRY_CAST(renamed_current AS UINTEGER)::BIGINT END AS alternative_current,
    row_number() OVER (
        ORDER BY poll_time NULLS LAST, gateway_id, source_file, device_id, channel
    ) AS poll_order
FROM channels
WHERE dev_name = 'pcu'
