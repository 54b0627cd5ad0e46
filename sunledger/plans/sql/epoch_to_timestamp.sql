SELECT gateway_id, source_file, device_id, channel, serial_number, period_end_time FROM typed_rows
