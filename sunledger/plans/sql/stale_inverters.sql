WITH inverters AS (
    SELECT gateway_id, serial_number, max(period_end_time) AS last_reading,
        max(poll_time) AS last_listed
    FROM timely_rows GROUP BY ALL
)
SELECT *, max(last_reading) OVER gateway AS gateway_last_reading,
    date_diff('second', last_reading, max(last_reading) OVER gateway) AS lag_seconds
FROM inverters
WINDOW gateway AS (PARTITION BY gateway_id)
QUALIFY lag_seconds > 3600 AND last_listed = max(last_listed) OVER gateway
