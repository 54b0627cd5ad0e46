SELECT site_id, year, month,
    row_number() OVER (
        PARTITION BY site_id, year, month
        ORDER BY sum(power_conversion_error_seconds) DESC, serial_number
    )::INTEGER AS place,
    serial_number, sum(power_conversion_error_seconds)::BIGINT AS error_seconds,
    count(*) AS n_error_readings, max(power_conversion_max_error_cycles) AS max_error_cycles
FROM reading_archive
WHERE power_conversion_error_seconds > 0
GROUP BY site_id, year, month, serial_number
QUALIFY place <= 3
