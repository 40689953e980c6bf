headline_value, n_valid, n_missing, mean, sd, median, p25, p75, scaled_100, construct_scaled_100, top2_pct,
positive_pct, trimmed_mean, n_payers, payer_pct, payer_mean, payer_median, incident_total, enrollment_total,
n_rate_schools
