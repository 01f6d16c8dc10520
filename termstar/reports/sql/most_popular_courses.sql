WITH demand AS (
    SELECT
        course_id,
        course_code,
        department,
        count(enrolment_id) AS enrolments,
        count(DISTINCT student_id) AS students
    FROM accepted_courses
    LEFT JOIN accepted_enrolments USING (course_id)
    GROUP BY ALL
)
SELECT
    *,
    (rank() OVER (ORDER BY students DESC))::INTEGER AS overall_rank,
    (rank() OVER (PARTITION BY department ORDER BY students DESC))::INTEGER AS department_rank
FROM demand
