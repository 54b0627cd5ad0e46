SELECT count(*) = 0 AS equal, count(DISTINCT (serial_number, period_end_time)) AS n_differences
FROM (
    (SELECT * FROM archived EXCEPT SELECT * FROM bucket_readings)
    UNION ALL
    (SELECT * FROM bucket_readings EXCEPT SELECT * FROM archived)
)
