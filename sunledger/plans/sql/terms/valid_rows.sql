SELECT * FROM inverter_rows WHERE reasons = ''
