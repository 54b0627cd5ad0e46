SELECT * FROM archived
UNION ALL
SELECT * EXCLUDE (gateway_id, site_id, batch_time, lowness) FROM valid_staged
