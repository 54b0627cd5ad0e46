SELECT (max(period_end_time) AT TIME ZONE 'UTC')::DATE AS last_date FROM reading_archive
