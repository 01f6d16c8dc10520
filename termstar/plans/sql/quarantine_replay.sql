WITH held AS (
    SELECT 'enrolments' AS table_name, enrolment_id AS row_id, student_id, course_id
    FROM kept_enrolments ANTI JOIN accepted_enrolments USING (enrolment_id)
    UNION ALL
    SELECT 'payments', payment_id, student_id, course_id
    FROM kept_payments ANTI JOIN accepted_payments USING (payment_id)
)
SELECT
    *,
    CASE
        WHEN student_id NOT IN (
            SELECT student_id FROM accepted_students
            UNION SELECT student_id FROM accepted_students_next
        ) THEN 'unknown_student'
        WHEN course_id NOT IN (
            SELECT course_id FROM accepted_courses UNION SELECT course_id FROM accepted_courses_next
        ) THEN 'unknown_course'
        ELSE 'released'
    END AS outcome
FROM held
