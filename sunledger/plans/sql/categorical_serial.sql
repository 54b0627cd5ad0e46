SELECT serial_number, count(*) AS n_readings FROM reading_archive GROUP BY ALL
