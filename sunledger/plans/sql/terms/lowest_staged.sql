-- Per key, the lowest valid staged row, in the 16 reading columns.
SELECT * EXCLUDE (gateway_id, site_id, batch_time, lowness) FROM valid_staged
QUALIFY row_number() OVER (PARTITION BY serial_number, period_end_time ORDER BY lowness) = 1
