WITH stored AS (
    SELECT year, month, period_end_time, TIMESTAMPTZ '-infinity' AS added_at FROM archived
    UNION ALL
    SELECT year, month, period_end_time, batch_time
    FROM earliest_staged ANTI JOIN archived USING (serial_number, period_end_time)
), merges AS (
    SELECT batch_time, count(*) FILTER (added_at < batch_time) AS n_before,
        count(*) FILTER (added_at = batch_time) AS n_added,
        min(period_end_time) AS start_time, max(period_end_time) AS end_time
    FROM (SELECT DISTINCT batch_time, year, month FROM valid_staged) JOIN stored USING (year, month)
    WHERE added_at <= batch_time
    GROUP BY batch_time
), loads AS (
    SELECT batch_time, count(*) FILTER (faults <> '') AS n_rejects,
        count(*) FILTER (faults = '') AS n_rows_loaded
    FROM judged_staged GROUP BY batch_time
)
SELECT loads.*, coalesce(n_before, 0) AS n_rows_loaded_from_archive,
    coalesce(n_added, 0) AS n_rows_appended,
    coalesce(n_before + n_added, 0) AS n_rows_after_merging,
    start_time, end_time, coalesce(n_added, 0) > 0 AS changed
FROM loads LEFT JOIN merges USING (batch_time)
