SELECT gateway_id, count(*) AS n_pending, min(poll_time) AS oldest_poll_time,
    date_diff('second', min(poll_time), TIMESTAMPTZ '2026-02-01 02:00:00+00') AS age_seconds,
    round_even(age_seconds / 60, 0)::BIGINT AS age_minutes
FROM named_files
WHERE is_poll AND folder = 'incoming'
GROUP BY gateway_id
