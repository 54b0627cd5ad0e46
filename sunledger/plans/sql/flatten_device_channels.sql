SELECT gateway_id, source_file, device_id, channel, dev_name, serial_number, active, mod_gone,
    created, endDate AS end_date, joulesProduced AS joules_produced, joulesUsed AS joules_used,
    rssi, watts_now, lifetime_joules
FROM channels
