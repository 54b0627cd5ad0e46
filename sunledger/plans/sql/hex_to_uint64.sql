SELECT gateway_id, source_file, device_id, channel, serial_number, flags FROM typed_rows
