SELECT min(period_end_time) AS start_time, max(period_end_time) AS end_time FROM merged_months
