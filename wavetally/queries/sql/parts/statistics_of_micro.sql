-- Values are summed as whole multiples of 2^-60, because even a compensated sum of doubles depends on
-- the order of the rows, and with it a mean that lies on a rounding boundary.
-- uses: dim_indicator
WITH grouped AS (
    SELECT indicator_id, survey_year, 0 AS region_code, value, enrollment_denominator AS pupils FROM micro
    UNION ALL
    SELECT indicator_id, survey_year, region_code, value, enrollment_denominator
    FROM micro WHERE region_code IS NOT NULL
), bounds AS (
    SELECT indicator_id, survey_year, region_code, list(value ORDER BY value) AS sorted,
        sorted[1 + ceil((count(value) - 1) / 100)::BIGINT] AS lowest_kept,
        sorted[1 + floor((count(value) - 1) * 99 / 100)::BIGINT] AS highest_kept
    FROM grouped GROUP BY indicator_id, survey_year, region_code
), sums AS (
    SELECT indicator_id, survey_year, region_code, count(value) AS n_valid,
        count(*) - count(value) AS n_missing,
        sum(units)::DOUBLE / 2 ** 60 / count(value) AS average, stddev_samp(value) AS deviation,
        quantile_cont(value, 0.25) AS p25, median(value) AS median, quantile_cont(value, 0.75) AS p75,
        count(*) FILTER (value = scale_max OR value = scale_max - 1) AS n_top,
        count(*) FILTER (value = positive_code) AS n_positive, count(*) FILTER (value > 0) AS payers,
        (sum(units) FILTER (value > 0))::DOUBLE / 2 ** 60 AS paid,
        median(value) FILTER (value > 0) AS typical,
        (sum(units) FILTER (is_kept))::DOUBLE / 2 ** 60 / count(*) FILTER (is_kept) AS trimmed,
        count(value) FILTER (pupils > 0) AS paired, fsum(value) FILTER (pupils > 0) AS incidents,
        fsum(pupils) FILTER (pupils > 0 AND value IS NOT NULL) AS enrolled
    FROM (
        SELECT *, (value * 2 ** 60)::HUGEINT AS units, value BETWEEN lowest_kept AND highest_kept AS is_kept
        FROM grouped JOIN bounds USING (indicator_id, survey_year, region_code)
    )
    JOIN dim_indicator USING (indicator_id)
    GROUP BY ALL
), typed AS (
    SELECT *, if(n_valid > 0, stat_type, NULL) AS kind,
        if(kind = 'likert', (average - scale_min) / nullif(scale_max - scale_min, 0) * 100, NULL) AS score
    FROM sums JOIN dim_indicator USING (indicator_id)
)
SELECT *, printf('%.4f', average)::DOUBLE AS mean, printf('%.4f', deviation)::DOUBLE AS sd,
    printf('%.2f', if(kind = 'score100', average, score))::DOUBLE AS scaled_100,
    printf('%.2f', if(reverse_item = 'Y', 100 - score, score))::DOUBLE AS construct_scaled_100,
    printf('%.2f', if(score IS NOT NULL, n_top / n_valid * 100, NULL))::DOUBLE AS top2_pct,
    printf('%.2f', if(kind = 'binary', n_positive / n_valid * 100, NULL))::DOUBLE AS positive_pct,
    printf('%.4f', if(kind = 'continuous' AND n_valid >= 20, trimmed, NULL))::DOUBLE AS trimmed_mean,
    if(kind = 'continuous', payers, NULL) AS n_payers,
    printf('%.2f', n_payers / (n_valid + n_missing) * 100)::DOUBLE AS payer_pct,
    printf('%.4f', paid / n_payers)::DOUBLE AS payer_mean,
    if(kind = 'continuous', typical, NULL) AS payer_median,
    if(kind = 'school_rate', incidents, NULL) AS incident_total,
    if(kind = 'school_rate', enrolled, NULL) AS enrollment_total,
    if(kind = 'school_rate', paired, NULL) AS n_rate_schools,
    printf('%.4f', incident_total / enrollment_total * 100)::DOUBLE AS rate,
    CASE kind
        WHEN 'continuous' THEN coalesce(payer_median, median)
        WHEN 'school_count' THEN mean
        ELSE coalesce(scaled_100, positive_pct, rate)
    END AS headline_value,
    CASE stat_type
        WHEN 'likert' THEN 'scaled score'
        WHEN 'binary' THEN 'positive percent'
        WHEN 'continuous' THEN 'payer median'
        WHEN 'score100' THEN 'mean score'
        WHEN 'school_count' THEN 'mean per school'
        WHEN 'school_rate' THEN 'per 100 students'
    END AS headline_value_type
FROM typed
