-- The slots at which a streak of five flips a gateway between healthy and failing.
WITH streaks AS (
    SELECT gateway_id, slot, status <> 'ok' AS failed FROM slots
    WHERE status <> 'pending'
    WINDOW five AS (PARTITION BY gateway_id ORDER BY slot ROWS 4 PRECEDING)
    QUALIFY count(*) OVER five = 5 AND bool_and(failed) OVER five = bool_or(failed) OVER five
)
SELECT gateway_id, slot, CASE WHEN failed THEN 'opened' ELSE 'resolved' END AS alert
FROM streaks
QUALIFY failed <> lag(failed, 1, false) OVER (PARTITION BY gateway_id ORDER BY slot)
