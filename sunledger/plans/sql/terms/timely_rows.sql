-- Valid rows that did not lie in the future of their poll.
SELECT * FROM valid_rows WHERE period_end_time <= poll_time + INTERVAL 300 SECONDS
