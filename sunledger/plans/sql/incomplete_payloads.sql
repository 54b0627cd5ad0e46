WITH counts AS (
    SELECT gateway_id, coalesce(n_devices, 0) AS listed,
    CASE WHEN json_type(payload, '$.deviceCount') LIKE '%BIGINT'
        THEN TRY_CAST(payload ->> '$.deviceCount' AS BIGINT) END AS declared,
    CASE WHEN json_type(payload, '$.deviceDataLimit') LIKE '%BIGINT'
        THEN TRY_CAST(payload ->> '$.deviceDataLimit' AS BIGINT) END AS device_limit
    FROM polls LEFT JOIN (
        SELECT gateway_id, source_file, count(*) AS n_devices FROM devices GROUP BY ALL
    ) USING (gateway_id, source_file)
)
SELECT gateway_id, count(declared) AS n_polls, count(*) FILTER (declared > listed) AS n_short,
    count(*) FILTER (declared > listed AND listed >= device_limit) AS n_at_limit,
    max(declared::HUGEINT - listed)::BIGINT AS max_shortfall
FROM counts
GROUP BY gateway_id
HAVING n_short > 0
