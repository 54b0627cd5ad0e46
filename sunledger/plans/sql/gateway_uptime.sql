WITH decided AS (
    SELECT *, (slot AT TIME ZONE 'UTC')::DATE AS run_date,
        count(*) FILTER (status = 'ok') OVER (PARTITION BY gateway_id ORDER BY slot) AS n_ok_so_far
    FROM slots WHERE status <> 'pending'
), streaks AS (
    SELECT *,
        count(*) FILTER (status <> 'ok') OVER (PARTITION BY gateway_id, run_date, n_ok_so_far) AS n
    FROM decided
)
SELECT gateway_id, run_date, count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'error') AS n_error,
    count(*) FILTER (status = 'timeout') AS n_timeout,
    count(*) FILTER (status = 'missed') AS n_missed,
    n_ok / count(*) AS uptime, max(n) AS longest_failure
FROM streaks
GROUP BY gateway_id, run_date
