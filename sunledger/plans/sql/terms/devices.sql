-- One row per poll and device. A field of another JSON type is null.
SELECT p.* EXCLUDE (payload), d.key AS device_id, d.value AS device,
    CASE WHEN json_type(d.value, '$.devName') = 'VARCHAR'
        THEN d.value ->> '$.devName' END AS dev_name,
    CASE WHEN json_type(d.value, '$.sn') = 'VARCHAR'
        THEN d.value ->> '$.sn' END AS serial_number,
    CASE WHEN json_type(d.value, '$.active') = 'BOOLEAN'
        THEN (d.value ->> '$.active') = 'true' END AS active,
    CASE WHEN json_type(d.value, '$.modGone') = 'BOOLEAN'
        THEN (d.value ->> '$.modGone') = 'true' END AS mod_gone
FROM polls p, json_each(p.payload) d
WHERE d.type = 'OBJECT' AND d.key NOT IN ('deviceCount', 'deviceDataLimit')
