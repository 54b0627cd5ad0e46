SELECT gateway_id, source_file, device_id, channel, serial_number,
    endDate, duration, joulesProduced, acVoltageINmV, acCurrentInmA, dcVoltageINmV, dcCurrentINmA,
    acFrequencyINmHz, channelTemp, pwrConvErrSecs, pwrConvMaxErrCycles, flags_hex, today
FROM channels
WHERE dev_name = 'pcu'
