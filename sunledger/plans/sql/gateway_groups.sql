WITH RECURSIVE heard AS (
    SELECT DISTINCT gateway_id, serial_number FROM valid_rows WHERE trim(serial_number, '0') <> ''
), links AS (
    SELECT DISTINCT a.gateway_id, b.gateway_id AS neighbour
    FROM heard a JOIN heard b USING (serial_number)
), reached AS (
    SELECT gateway_id AS origin, gateway_id FROM raw_polls
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (gateway_id)
)
SELECT origin AS gateway_id, min(gateway_id) AS group_id, count(DISTINCT gateway_id) AS n_gateways,
    count(DISTINCT serial_number) AS n_inverters
FROM reached LEFT JOIN heard USING (gateway_id)
GROUP BY origin
