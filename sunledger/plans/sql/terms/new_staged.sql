SELECT * FROM lowest_staged ANTI JOIN archived USING (serial_number, period_end_time)
