SELECT * FROM archived WHERE period_end_time >= TIMESTAMPTZ '2026-01-30 00:00:00+00'
