SELECT gateway_id, source_file, device_id, channel, reasons FROM inverter_rows WHERE reasons <> ''
UNION ALL
SELECT gateway_id, source_file, NULL, NULL, 'bad_payload' FROM polls WHERE payload IS NULL
