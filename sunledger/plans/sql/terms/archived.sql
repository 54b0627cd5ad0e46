-- The archive in the 16 reading columns.
SELECT * EXCLUDE (gateway_id, site_id) FROM reading_archive
