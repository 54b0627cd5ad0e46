SELECT serial_number, created, gateway_id, source_file, device_id, channel FROM normalised
