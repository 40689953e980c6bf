-- uses: new_wave_headlines
SELECT topic_code, respondent, prev_value, curr_value, mean_n_valid, delta, delta_pct, direction,
    abs_delta_rank
FROM new_wave_headlines
