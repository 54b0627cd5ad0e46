-- Per key, the lowest valid staged row of the first batch that has one.
SELECT * EXCLUDE (lowness) FROM valid_staged
QUALIFY row_number() OVER (
    PARTITION BY serial_number, period_end_time ORDER BY batch_time, lowness
) = 1
