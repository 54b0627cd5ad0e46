WITH marked AS (
    SELECT *, period_end_time > INTERVAL 30 MINUTES
        + lag(period_end_time) OVER (PARTITION BY serial_number ORDER BY period_end_time) AS wakes
    FROM earliest_staged
), numbered AS (
    SELECT *,
        count(*) FILTER (wakes) OVER (PARTITION BY serial_number ORDER BY period_end_time) AS number
    FROM marked
)
SELECT serial_number, min(period_end_time) AS first_end, max(period_end_time) AS last_end,
    count(*) AS n_readings, sum(joules_produced)::BIGINT AS joules
FROM numbered
GROUP BY serial_number, number
