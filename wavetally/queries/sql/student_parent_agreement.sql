-- uses: student_parent_link, respondent_topic_scores
SELECT s.topic_code, l.survey_year, count(*) AS n_pairs, avg(s.score) AS student_mean,
    avg(p.score) AS parent_mean, avg(abs(s.score - p.score)) AS mean_abs_gap,
    if(least(var_pop(s.score), var_pop(p.score)) > 1e-18, corr(s.score, p.score), NULL) AS correlation
FROM student_parent_link l
JOIN respondent_topic_scores s ON s.respondent = 'student' AND s.case_no = student_case_no
JOIN respondent_topic_scores p
    ON p.respondent = 'parent' AND p.case_no = parent_case_no AND p.topic_code = s.topic_code
GROUP BY s.topic_code, l.survey_year
