SELECT year, month, count(*) FILTER (NOT restored) AS n_before,
    count(*) FILTER (restored) AS n_restored, count(*) AS n_after,
    sum(joules_produced)::BIGINT AS joules_after
FROM (
    SELECT *, false AS restored FROM archived
    UNION ALL
    SELECT *, true FROM bucket_readings ANTI JOIN archived USING (serial_number, period_end_time)
)
GROUP BY year, month
