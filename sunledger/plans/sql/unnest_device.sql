SELECT gateway_id, source_file, device_id, dev_name, serial_number, active, mod_gone FROM devices
