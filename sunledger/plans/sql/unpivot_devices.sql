SELECT gateway_id, source_file, device_id FROM devices
