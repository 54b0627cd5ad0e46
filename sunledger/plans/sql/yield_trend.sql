WITH trends AS (
    SELECT site_id, serial_number, count(*) AS n_days, avg(ratio) AS mean_ratio,
        regr_slope(ratio, local_date - DATE '1970-01-01') AS slope
    FROM daily_ratios WHERE local_date >= DATE '2000-01-01' GROUP BY ALL
)
SELECT * EXCLUDE (slope), CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope_per_day
FROM trends
WHERE n_days >= 5
