SELECT * FROM daily_ratios WHERE 5 * joules < 4 * site_median_joules
