WITH seats AS (
    SELECT *, count(*) OVER (PARTITION BY semester, course_id) AS class_size
    FROM (SELECT DISTINCT semester, course_id, student_id FROM accepted_enrolments)
)
SELECT
    semester,
    a.course_id AS course_a,
    b.course_id AS course_b,
    count(*) AS shared_students,
    count(*) / (any_value(a.class_size + b.class_size) - count(*)) AS overlap
FROM seats AS a
JOIN seats AS b USING (semester, student_id)
WHERE a.course_id < b.course_id
GROUP BY ALL
