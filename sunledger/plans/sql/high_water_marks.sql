WITH dated AS (
    SELECT *,
        (max(period_end_time) OVER (PARTITION BY gateway_id) AT TIME ZONE 'UTC')::DATE AS last_date
    FROM reading_archive
)
SELECT gateway_id, count(serial_number) AS n_rows, count(DISTINCT serial_number) AS n_inverters,
    min(period_end_time) AS first_time, max(period_end_time) AS last_time, last_date,
    date_trunc('month', last_date)::DATE AS month_start,
    count(*) FILTER (period_end_time AT TIME ZONE 'UTC' >= date_trunc('month', last_date))
        AS n_rows_latest_month
FROM dated FULL JOIN gateways USING (gateway_id)
GROUP BY gateway_id, last_date
