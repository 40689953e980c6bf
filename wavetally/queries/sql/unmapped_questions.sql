-- uses: link_sheet_read
SELECT respondent, area, question_name, count(*) AS n_rows, min(row_no) AS first_row_no
FROM link_sheet_read ANTI JOIN taxonomy USING (respondent, area, question_name)
GROUP BY ALL
