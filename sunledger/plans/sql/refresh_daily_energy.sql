SELECT serial_number, (period_end_time AT TIME ZONE 'UTC')::DATE AS utc_date,
    CASE WHEN bool_and(added) THEN 'inserted' ELSE 'updated' END AS change,
    count(*) FILTER (added) AS n_added, count(*) AS n_readings,
    sum(joules_produced)::BIGINT AS joules
FROM merged_months
GROUP BY serial_number, utc_date
HAVING bool_or(added)
