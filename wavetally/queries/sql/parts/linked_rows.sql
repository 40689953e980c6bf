-- uses: link_sheet_read
SELECT * FROM link_sheet_read JOIN taxonomy USING (respondent, area, question_name)
QUALIFY row_no = min(row_no) OVER (PARTITION BY indicator_id)
