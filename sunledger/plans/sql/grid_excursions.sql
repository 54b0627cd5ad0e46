WITH abnormal AS (
    SELECT *, micros - period_duration AS began FROM powered
    WHERE ac_voltage_mv > 0 AND ac_frequency_mhz > 0 AND seconds <= 86400
    WINDOW site AS (PARTITION BY site_id)
    QUALIFY abs(ac_voltage_mv - median(ac_voltage_mv) OVER site) * 10
            > median(ac_voltage_mv) OVER site
        OR abs(ac_frequency_mhz - median(ac_frequency_mhz) OVER site) * 100
            > median(ac_frequency_mhz) OVER site
), beginnings AS (
    SELECT DISTINCT site_id, began AS period_began FROM abnormal a
    WHERE NOT EXISTS (
        SELECT 1 FROM abnormal b
        WHERE b.site_id = a.site_id AND b.began < a.began AND b.micros >= a.began
    )
)
SELECT a.site_id, make_timestamptz(period_began) AS start_time, max(period_end_time) AS end_time,
    count(*) AS n_readings, count(DISTINCT serial_number) AS n_inverters,
    min(ac_voltage_mv) AS min_voltage_mv, max(ac_voltage_mv) AS max_voltage_mv,
    min(ac_frequency_mhz) AS min_frequency_mhz, max(ac_frequency_mhz) AS max_frequency_mhz
FROM abnormal a ASOF JOIN beginnings b ON a.site_id = b.site_id AND a.began >= b.period_began
GROUP BY a.site_id, period_began
