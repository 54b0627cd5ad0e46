SELECT * FROM archived
UNION ALL
SELECT * FROM bucket_readings ANTI JOIN archived USING (year, month)
