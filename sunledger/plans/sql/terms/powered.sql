-- Readings whose period has a positive length.
SELECT *, period_duration / 1000000 AS seconds, joules_produced / seconds AS watts,
    epoch_us(period_end_time) AS micros
FROM reading_archive
WHERE period_duration > 0
