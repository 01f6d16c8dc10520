WITH first_run(table_name, row_count, total_amount) AS (
    SELECT 'students', count(*), NULL FROM accepted_students
    UNION ALL SELECT 'courses', count(*), NULL FROM accepted_courses
    UNION ALL SELECT 'enrolments', count(*), NULL FROM accepted_enrolments
    UNION ALL SELECT 'payments', count(*), coalesce(sum(amount), 0) FROM accepted_payments
    UNION ALL SELECT 'dim_student', count(*), NULL FROM accepted_students
    UNION ALL SELECT 'dim_course', count(*), NULL FROM accepted_courses
    UNION ALL SELECT 'dim_date', count(*), NULL FROM date_members
    UNION ALL SELECT 'fact_enrolments', count(*), coalesce(sum(payment_amount), 0) FROM fact
),
later_runs(table_name, row_count, total_amount) AS (
    SELECT 'students', count(*), NULL FROM accepted_students_next
    UNION ALL SELECT 'courses', count(*), NULL FROM accepted_courses_next
    UNION ALL SELECT 'enrolments', count(*), NULL FROM accepted_enrolments_next
    UNION ALL SELECT 'payments', count(*), coalesce(sum(amount), 0) FROM accepted_payments_next
    UNION ALL SELECT 'dim_student', count(*), NULL
        FROM accepted_students FULL JOIN accepted_students_next USING (student_id)
    UNION ALL SELECT 'dim_course', count(*), NULL
        FROM accepted_courses FULL JOIN accepted_courses_next USING (course_id)
    UNION ALL SELECT 'dim_date', count(*), NULL
        FROM date_members FULL JOIN date_members_next USING (date_key)
    UNION ALL SELECT 'fact_enrolments', count(*), coalesce(sum(payment_amount), 0) FROM fact_next
)
SELECT run, table_name, row_count, total_amount::DECIMAL(22, 2) AS total_amount
FROM (SELECT 1 AS run, * FROM first_run UNION ALL SELECT unnest([2, 3]), * FROM later_runs)
