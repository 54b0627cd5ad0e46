WITH missing AS (
    SELECT gateway_id, source_file, count(DISTINCT (serial_number, period_end_time)) AS n_missing
    FROM valid_rows ANTI JOIN archived USING (serial_number, period_end_time)
    GROUP BY ALL
), invalid AS (
    SELECT DISTINCT gateway_id, source_file, true AS has_invalid
    FROM inverter_rows WHERE reasons <> ''
)
SELECT gateway_id, source_file,
    CASE
        WHEN payload IS NULL OR has_invalid THEN 'keep_bad'
        WHEN n_missing > 0 THEN 'keep_unarchived'
        ELSE 'retire'
    END AS decision,
    coalesce(n_missing, 0) AS n_missing
FROM polls
LEFT JOIN missing USING (gateway_id, source_file)
LEFT JOIN invalid USING (gateway_id, source_file)
