WITH sightings AS (
    SELECT *, {'sn': serial_number, 'kind': dev_name, 'active': active, 'gone': mod_gone} AS state
    FROM devices WHERE poll_time IS NOT NULL
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER device AS changed FROM sightings
    WINDOW device AS (PARTITION BY gateway_id, device_id ORDER BY poll_time, source_file)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER device AS version FROM marked
    WINDOW device AS (PARTITION BY gateway_id, device_id ORDER BY poll_time, source_file)
)
SELECT gateway_id, device_id, version, serial_number, dev_name, active, mod_gone,
    min(poll_time) AS valid_from,
    lead(min(poll_time)) OVER (PARTITION BY gateway_id, device_id ORDER BY version) AS valid_to,
    count(*) AS n_polls
FROM numbered
GROUP BY gateway_id, device_id, version, serial_number, dev_name, active, mod_gone
