SELECT year, month,
    row_number() OVER (PARTITION BY year, month ORDER BY serial_number, period_end_time)
        AS position,
    serial_number, period_end_time
FROM reading_archive
