SELECT serial_number, period_end_time,
    year(period_end_time AT TIME ZONE 'UTC')::INTEGER AS year,
    month(period_end_time AT TIME ZONE 'UTC')::INTEGER AS month
FROM staged_readings
