WITH counted AS (
    SELECT * FROM valid_rows WHERE lifetime_joules >= 0
    QUALIFY row_number() OVER (PARTITION BY serial_number, period_end_time ORDER BY poll_order) = 1
), steps AS (
    SELECT *, lifetime_joules
        - lag(lifetime_joules) OVER (PARTITION BY serial_number ORDER BY period_end_time) AS rise
    FROM counted
)
SELECT serial_number, count(*) AS n_steps, count(*) FILTER (rise < 0) AS n_resets,
    coalesce(sum(rise) FILTER (rise >= 0), 0)::BIGINT AS counter_joules,
    coalesce(sum(joules_produced) FILTER (rise >= 0), 0)::BIGINT AS reported_joules,
    counter_joules - reported_joules AS unreported_joules
FROM steps
WHERE rise IS NOT NULL
GROUP BY serial_number
