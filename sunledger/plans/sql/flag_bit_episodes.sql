WITH series AS (
    SELECT *, row_number() OVER inverter AS place, lead(period_end_time) OVER inverter AS next_end
    FROM reading_archive
    WHERE flags BETWEEN 0 AND 18446744073709551615
    WINDOW inverter AS (PARTITION BY serial_number ORDER BY period_end_time)
), raised AS (
    SELECT *,
        place - row_number() OVER (PARTITION BY serial_number, bit_no ORDER BY place) AS episode
    FROM series JOIN range(64) bits(bit_no) ON (flags::UBIGINT >> bit_no::UBIGINT) % 2 = 1
)
SELECT serial_number, bit_no::INTEGER AS bit_no, min(period_end_time) AS first_end,
    max(period_end_time) AS last_end, count(*) AS n_readings,
    last(next_end ORDER BY place) AS cleared_at
FROM raised
GROUP BY serial_number, bit_no, episode
