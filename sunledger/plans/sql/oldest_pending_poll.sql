SELECT gateway_id, n_pending, oldest_poll_time FROM backlog
