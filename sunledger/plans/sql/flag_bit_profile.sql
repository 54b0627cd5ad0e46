SELECT bit_no::INTEGER AS bit_no, count(flags) AS n_readings,
    count(DISTINCT serial_number) AS n_inverters,
    count(*) FILTER (power_conversion_error_seconds > 0) AS n_with_errors,
    sum(joules_produced) / nullif(n_readings, 0) AS mean_joules,
    sum(ac_voltage_mv) / nullif(n_readings, 0) AS mean_ac_voltage_mv,
    sum(inverter_temperature_celsius) / nullif(n_readings, 0) AS mean_temperature_celsius
FROM range(64) bits(bit_no)
LEFT JOIN reading_archive ON (TRY_CAST(flags AS UBIGINT) >> bit_no::UBIGINT) % 2 = 1
GROUP BY bit_no
