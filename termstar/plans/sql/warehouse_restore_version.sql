WITH stages(stage, source) AS (
    VALUES ('loaded', 'first'), ('bad_load', 'csv'), ('restored', 'first'), ('next_load', 'next')
),
-- Each load that follows the first builds on the first one's dimensions, and on no other's.
totals(source, table_name, row_count, total_amount) AS (
    SELECT 'first', 'students', count(*), NULL FROM accepted_students
    UNION ALL SELECT 'first', 'courses', count(*), NULL FROM accepted_courses
    UNION ALL SELECT 'first', 'enrolments', count(*), NULL FROM accepted_enrolments
    UNION ALL SELECT 'first', 'payments', count(*), coalesce(sum(amount), 0) FROM accepted_payments
    UNION ALL SELECT 'first', 'dim_student', count(*), NULL FROM accepted_students
    UNION ALL SELECT 'first', 'dim_course', count(*), NULL FROM accepted_courses
    UNION ALL SELECT 'first', 'dim_date', count(*), NULL FROM date_members
    UNION ALL SELECT 'first', 'fact_enrolments', count(*), coalesce(sum(payment_amount), 0)
        FROM fact

    UNION ALL SELECT 'csv', 'students', count(*), NULL FROM accepted_students_csv
    UNION ALL SELECT 'csv', 'courses', count(*), NULL FROM accepted_courses_csv
    UNION ALL SELECT 'csv', 'enrolments', count(*), NULL FROM accepted_enrolments_csv
    UNION ALL SELECT 'csv', 'payments', count(*), coalesce(sum(amount), 0)
        FROM accepted_payments_csv
    UNION ALL SELECT 'csv', 'dim_student', count(*), NULL
        FROM accepted_students FULL JOIN accepted_students_csv USING (student_id)
    UNION ALL SELECT 'csv', 'dim_course', count(*), NULL
        FROM accepted_courses FULL JOIN accepted_courses_csv USING (course_id)
    UNION ALL SELECT 'csv', 'dim_date', count(*), NULL
        FROM date_members FULL JOIN date_members_csv USING (date_key)
    UNION ALL SELECT 'csv', 'fact_enrolments', count(*), coalesce(sum(payment_amount), 0)
        FROM fact_csv

    UNION ALL SELECT 'next', 'students', count(*), NULL FROM accepted_students_next
    UNION ALL SELECT 'next', 'courses', count(*), NULL FROM accepted_courses_next
    UNION ALL SELECT 'next', 'enrolments', count(*), NULL FROM accepted_enrolments_next
    UNION ALL SELECT 'next', 'payments', count(*), coalesce(sum(amount), 0)
        FROM accepted_payments_next
    UNION ALL SELECT 'next', 'dim_student', count(*), NULL
        FROM accepted_students FULL JOIN accepted_students_next USING (student_id)
    UNION ALL SELECT 'next', 'dim_course', count(*), NULL
        FROM accepted_courses FULL JOIN accepted_courses_next USING (course_id)
    UNION ALL SELECT 'next', 'dim_date', count(*), NULL
        FROM date_members FULL JOIN date_members_next USING (date_key)
    UNION ALL SELECT 'next', 'fact_enrolments', count(*), coalesce(sum(payment_amount), 0)
        FROM fact_next
)
SELECT
    stage,
    table_name,
    row_count,
    total_amount::DECIMAL(22, 2) AS total_amount,
    if(table_name IN ('dim_student', 'dim_course', 'fact_enrolments'), row_count, NULL)
        AS highest_key
FROM stages JOIN totals USING (source)
