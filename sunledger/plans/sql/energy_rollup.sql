SELECT ['gateway', 'site', 'fleet'][1 + grouping(site_id) + grouping(gateway_id)] AS level,
    year, month, site_id, gateway_id, count(*) AS n_readings,
    count(DISTINCT serial_number) AS n_inverters, sum(joules_produced)::BIGINT AS joules
FROM reading_archive
GROUP BY year, month, ROLLUP (site_id, gateway_id)
