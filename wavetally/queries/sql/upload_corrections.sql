-- uses: micro_publish, merged_microdata
WITH published AS (
    WITH micro AS (FROM micro_publish), compared AS (SELECT 2021 AS earlier_year, 2025 AS later_year)
    FROM (${figures_of_micro})
), corrected AS (
    WITH micro AS (FROM merged_microdata), compared AS (SELECT 2025 AS earlier_year, 2026 AS later_year)
    FROM (${figures_of_micro})
)
SELECT corrected.*, published.value AS value_before
FROM corrected LEFT JOIN published USING (table_name, subject, respondent, survey_year, part)
