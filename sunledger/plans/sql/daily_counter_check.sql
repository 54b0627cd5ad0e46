SELECT serial_number, local_date, max(watt_hours_today) AS counter_wh,
    sum(joules_produced)::BIGINT AS archived_joules,
    CASE WHEN counter_wh > 0 THEN archived_joules / (3600 * counter_wh) END AS coverage,
    abs(archived_joules - 3600 * counter_wh) <= 3600 AS complete
FROM local_readings
GROUP BY serial_number, local_date
