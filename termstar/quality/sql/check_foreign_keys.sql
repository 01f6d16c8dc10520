WITH children AS (
    SELECT 'enrolments' AS table_name, student_id, course_id FROM enrolments
    UNION ALL SELECT 'payments', student_id, course_id FROM payments
),
broken AS (
    SELECT
        table_name,
        'student_id' AS column_name,
        student_id AS referenced_id,
        student_id IN (SELECT student_id FROM students) AS delivered
    FROM children ANTI JOIN accepted_students USING (student_id)
    UNION ALL
    SELECT table_name, 'course_id', course_id, course_id IN (SELECT course_id FROM courses)
    FROM children ANTI JOIN accepted_courses USING (course_id)
)
SELECT
    table_name,
    column_name,
    referenced_id,
    if(delivered, 'rejected', 'absent') AS cause,
    count(*) AS row_count
FROM broken
WHERE referenced_id IS NOT NULL
GROUP BY ALL
