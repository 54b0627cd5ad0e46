WITH incidents AS (
    SELECT gateway_id, slot AS opened_at,
        lead(slot) OVER (PARTITION BY gateway_id ORDER BY slot) AS closed_at
    FROM alerts
    QUALIFY alert = 'opened'
)
SELECT gateway_id, opened_at, closed_at, 4 + count(*) AS n_failed
FROM incidents JOIN slots USING (gateway_id)
WHERE status NOT IN ('ok', 'pending') AND slot BETWEEN opened_at AND coalesce(closed_at, slot)
GROUP BY ALL
