SELECT * FROM archived
WHERE period_end_time AT TIME ZONE 'UTC' >= (
    SELECT date_trunc('month', max(period_end_time) AT TIME ZONE 'UTC') FROM archived
)
