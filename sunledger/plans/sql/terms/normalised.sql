-- The first valid copy of each report.
SELECT * FROM valid_rows
QUALIFY row_number() OVER (PARTITION BY serial_number, created ORDER BY poll_order) = 1
