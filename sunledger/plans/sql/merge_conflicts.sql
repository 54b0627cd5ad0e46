WITH versions AS (
    SELECT * EXCLUDE (gateway_id, site_id, batch_time, lowness), min(batch_time) AS batch_time
    FROM valid_staged NATURAL ANTI JOIN archived
    GROUP BY ALL
)
SELECT serial_number, period_end_time, count(*) AS n_versions, min(batch_time) AS first_batch_time,
    a.joules_produced AS archived_joules,
    max(abs(v.joules_produced - a.joules_produced)) AS max_joules_difference
FROM versions v JOIN archived a USING (serial_number, period_end_time)
GROUP BY ALL
