-- Each landed poll once, with its payload if that is one JSON object.
SELECT * EXCLUDE (body),
    CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
        THEN TRY_CAST(body AS JSON) END AS payload
FROM (SELECT DISTINCT * FROM raw_polls)
