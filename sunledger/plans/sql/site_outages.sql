WITH down AS (
    SELECT site_id, slot, count(*) FILTER (status <> 'ok') AS n_failed
    FROM slots JOIN gateways USING (gateway_id)
    WHERE status <> 'pending'
    GROUP BY site_id, slot
    HAVING n_failed >= 2 AND n_failed > count(*) / 2
), numbered AS (
    SELECT *, slot - to_minutes(row_number() OVER (PARTITION BY site_id ORDER BY slot)) AS outage
    FROM down
)
SELECT site_id, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS n_minutes,
    max(n_failed) AS peak_failed
FROM numbered
GROUP BY site_id, outage
HAVING n_minutes >= 5
