SELECT * EXCLUDE (is_poll) FROM named_files
