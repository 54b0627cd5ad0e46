-- Each inverter's day against the median of its site, where that is meaningful.
SELECT *, median(joules) OVER site_day AS site_median_joules,
    joules / median(joules) OVER site_day AS ratio
FROM (
    SELECT site_id, local_date, serial_number, count(*) AS n_readings,
        sum(joules_produced)::BIGINT AS joules
    FROM local_readings GROUP BY ALL
)
WINDOW site_day AS (PARTITION BY site_id, local_date)
QUALIFY count(*) OVER site_day >= 3 AND site_median_joules > 0
