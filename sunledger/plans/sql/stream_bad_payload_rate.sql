WITH invalid AS (
    SELECT DISTINCT gateway_id, source_file, true AS has_invalid
    FROM inverter_rows WHERE reasons <> ''
), windowed AS (
    SELECT *,
        time_bucket(INTERVAL 5 MINUTES, poll_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM polls LEFT JOIN invalid USING (gateway_id, source_file)
    WHERE poll_time IS NOT NULL
)
SELECT site_id, window_start, count(*) AS n_polls, count(*) FILTER (payload IS NULL) AS n_bad,
    count(has_invalid) AS n_invalid, (n_bad + n_invalid) / n_polls AS bad_share
FROM windowed
GROUP BY site_id, window_start
