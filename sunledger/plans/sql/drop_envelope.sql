SELECT gateway_id, source_file,
    coalesce(string_agg(device_id, ',' ORDER BY device_id), '') AS device_ids
FROM polls LEFT JOIN devices USING (gateway_id, source_file)
WHERE payload IS NOT NULL
GROUP BY ALL
