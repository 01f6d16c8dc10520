WITH loads AS (
    SELECT
        student_id,
        semester,
        count(*) AS courses,
        sum(coalesce(credit_points, 0))::BIGINT AS credit_points,
        count(*) - count(credit_points) AS courses_without_points
    FROM (SELECT DISTINCT student_id, semester, course_id FROM accepted_enrolments)
    JOIN accepted_courses USING (course_id)
    GROUP BY ALL
)
SELECT
    *,
    (sum(credit_points) OVER (PARTITION BY student_id ORDER BY semester))::BIGINT
        AS cumulative_points
FROM loads
