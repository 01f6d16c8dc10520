WITH placed AS (
    SELECT DISTINCT
        student_id, semester, semester[:4]::INTEGER * 2 + semester[6:]::INTEGER AS number
    FROM accepted_enrolments
    WHERE regexp_full_match(semester, '[0-9]{4}S[12]')
),
intake AS (
    SELECT
        student_id,
        min(semester) AS cohort,
        min(number) AS first_number,
        count(*) OVER (PARTITION BY min(semester)) AS cohort_size
    FROM placed
    GROUP BY student_id
)
SELECT
    cohort,
    semester,
    number - first_number AS semesters_since,
    count(*) AS students,
    cohort_size,
    count(*) / cohort_size AS retention
FROM placed
JOIN intake USING (student_id)
GROUP BY cohort, semester, semesters_since, cohort_size
