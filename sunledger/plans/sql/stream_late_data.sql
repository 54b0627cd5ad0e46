SELECT batch_time, year, month, count(*) AS n_added, sum(joules_produced)::BIGINT AS joules_added,
    count(*) FILTER (period_end_time < batch_time - INTERVAL 24 HOURS) AS n_late,
    min(period_end_time) AS oldest_end
FROM earliest_staged ANTI JOIN archived USING (serial_number, period_end_time)
GROUP BY ALL
