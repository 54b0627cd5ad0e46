SELECT r.*,
    ((period_end_time AT TIME ZONE 'UTC') + to_minutes(coalesce(utc_offset_minutes, 0)))::DATE
        AS local_date
FROM reading_archive r LEFT JOIN gateways USING (gateway_id)
