SELECT * EXCLUDE (gateway_id, site_id, batch_time), batch_time FROM earliest_staged
