SELECT gateway_id, source_file, device_id, channel, serial_number,
    CASE WHEN regexp_full_match(flags_hex, '0x[0-9a-fA-F]{1,16}') THEN flags_hex[3:] END AS flags
FROM channels
WHERE dev_name = 'pcu'
