SELECT gateway_id, source_file, device_id, channel, serial_number, period_duration FROM typed_rows
