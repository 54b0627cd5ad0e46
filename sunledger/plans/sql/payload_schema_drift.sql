WITH RECURSIVE shapes AS (
    SELECT md5(payload) AS digest, m.type, m.value,
        CASE
            WHEN m.type = 'OBJECT' AND m.key NOT IN ('deviceCount', 'deviceDataLimit') THEN '*'
            ELSE m.key
        END AS path
    FROM (SELECT DISTINCT payload FROM polls), json_each(payload) m
    UNION ALL
    SELECT digest, m.type, m.value,
        s.path || CASE WHEN s.type = 'ARRAY' THEN '[]' ELSE '.' || m.key END
    FROM (SELECT * FROM shapes WHERE type IN ('OBJECT', 'ARRAY')) s, json_each(s.value) m
), found AS (
    SELECT DISTINCT digest, path,
        CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type)
        END AS json_type
    FROM shapes
)
SELECT path, json_type, count(*) AS n_polls, count(DISTINCT gateway_id) AS n_gateways,
    min(poll_time) AS first_seen, max(poll_time) AS last_seen
FROM found JOIN (SELECT gateway_id, poll_time, md5(payload) AS digest FROM polls) USING (digest)
GROUP BY ALL
