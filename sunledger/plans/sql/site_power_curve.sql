WITH pieces AS (
    SELECT *, unnest(range(
        floor((micros - period_duration) / 900000000)::BIGINT * 900000000, micros, 900000000
    )) AS slot
    FROM powered WHERE seconds <= 86400
)
SELECT site_id, make_timestamptz(slot) AS slot_start,
    sum(joules_produced * (
        (least(micros, slot + 900000000) - greatest(micros - period_duration, slot))
        / period_duration
    )) AS joules,
    joules / 900 AS mean_watts, count(DISTINCT serial_number) AS n_inverters
FROM pieces
GROUP BY site_id, slot
