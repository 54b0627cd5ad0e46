SELECT serial_number, period_end_time,
    date_trunc('month', period_end_time AT TIME ZONE 'UTC')::DATE AS month_start
FROM reading_archive
