SELECT site_id, time_bucket(INTERVAL 1 HOUR, period_end_time) AS hour_start, count(*) AS n_readings,
    count(DISTINCT serial_number) AS n_inverters, sum(joules_produced)::BIGINT AS joules
FROM earliest_staged
GROUP BY ALL
