SELECT site_id, floor(inverter_temperature_celsius / 5)::INTEGER * 5 AS band_celsius,
    count(*) AS n_readings, sum(joules_produced) / sum(seconds) AS mean_watts,
    sum(dc_voltage_mv) / count(*) AS mean_dc_voltage_mv,
    count(*) FILTER (power_conversion_error_seconds > 0) / count(*) AS error_share
FROM powered
GROUP BY ALL
