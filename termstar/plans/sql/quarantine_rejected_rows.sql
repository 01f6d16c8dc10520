-- The ids that survive each stage, once per row. A row is rejected at the stage where it drops out.
WITH survivors(table_name, stage, row_id) AS (
    SELECT 'students', unnest([0, 1]), student_id FROM students
    UNION ALL SELECT 'students', 2, student_id FROM cleaned_students
        WHERE COLUMNS(['student_id', 'first_name', 'last_name']) IS NOT NULL
    UNION ALL SELECT 'students', 3, student_id FROM sound_students
    UNION ALL SELECT 'students', unnest([4, 5, 6, 7]), student_id FROM accepted_students

    UNION ALL SELECT 'courses', unnest([0, 1]), course_id FROM courses
    UNION ALL SELECT 'courses', 2, course_id FROM cleaned_courses
        WHERE COLUMNS(['course_id', 'course_code', 'course_name']) IS NOT NULL
    UNION ALL SELECT 'courses', 3, course_id FROM sound_courses
    UNION ALL SELECT 'courses', 4, course_id FROM kept_courses
    UNION ALL SELECT 'courses', unnest([5, 6, 7]), course_id FROM accepted_courses

    UNION ALL SELECT 'enrolments', unnest([0, 1]), enrolment_id FROM enrolments
    UNION ALL SELECT 'enrolments', 2, enrolment_id FROM cleaned_enrolments
        WHERE COLUMNS(*) IS NOT NULL
    UNION ALL SELECT 'enrolments', 3, enrolment_id FROM sound_enrolments
    UNION ALL SELECT 'enrolments', unnest([4, 5]), enrolment_id FROM kept_enrolments
    UNION ALL SELECT 'enrolments', 6, enrolment_id FROM kept_enrolments
        SEMI JOIN accepted_students USING (student_id)
    UNION ALL SELECT 'enrolments', 7, enrolment_id FROM accepted_enrolments

    UNION ALL SELECT 'payments', 0, payment_id FROM payments
    UNION ALL SELECT 'payments', 1, payment_id FROM payments
        ANTI JOIN readings ON raw = amount AND is_number AND money IS NULL
    UNION ALL SELECT 'payments', 2, payment_id FROM cleaned_payments
        WHERE COLUMNS(* EXCLUDE payment_method) IS NOT NULL
    UNION ALL SELECT 'payments', 3, payment_id FROM sound_payments
    UNION ALL SELECT 'payments', unnest([4, 5]), payment_id FROM kept_payments
    UNION ALL SELECT 'payments', 6, payment_id FROM kept_payments
        SEMI JOIN accepted_students USING (student_id)
    UNION ALL SELECT 'payments', 7, payment_id FROM accepted_payments
),
dropped AS (
    SELECT table_name, stage + 1 AS stage, row_id FROM survivors WHERE stage < 7
    EXCEPT ALL
    SELECT * FROM survivors
)
SELECT
    table_name,
    row_id,
    [
        'amount_overflow', 'required', 'too_long', 'repeated_id', 'repeated_code',
        'unknown_student', 'unknown_course'
    ][stage] AS reason
FROM dropped
