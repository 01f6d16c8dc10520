WITH missing AS (
    SELECT 'students' AS table_name, count(*) AS rows_checked, MAP {
        'student_id': count(*) - count(student_id),
        'first_name': count(*) - count((SELECT text FROM readings WHERE raw = first_name)),
        'last_name': count(*) - count((SELECT text FROM readings WHERE raw = last_name))
    } AS counts FROM students
    UNION ALL
    SELECT 'courses', count(*), MAP {
        'course_id': count(*) - count(course_id),
        'course_code': count(*) - count((SELECT text FROM readings WHERE raw = course_code)),
        'course_name': count(*) - count((SELECT text FROM readings WHERE raw = course_name))
    } FROM courses
    UNION ALL
    SELECT 'enrolments', count(*), MAP {
        'enrolment_id': count(*) - count(enrolment_id),
        'student_id': count(*) - count(student_id),
        'course_id': count(*) - count(course_id),
        'enrolment_date': count(*) - count((SELECT text FROM readings WHERE raw = enrolment_date)),
        'semester': count(*) - count((SELECT text FROM readings WHERE raw = semester)),
        'status': count(*) - count((SELECT text FROM readings WHERE raw = status))
    } FROM enrolments
    UNION ALL
    SELECT 'payments', count(*), MAP {
        'payment_id': count(*) - count(payment_id),
        'student_id': count(*) - count(student_id),
        'course_id': count(*) - count(course_id),
        'payment_date': count(*) - count((SELECT text FROM readings WHERE raw = payment_date)),
        'amount': count(*) - count((SELECT text FROM readings WHERE raw = amount))
    } FROM payments
),
null_when_cleaned(column_name, null_rows) AS (
    SELECT 'enrolment_date', count(*) - count(enrolment_date) FROM cleaned_enrolments
    UNION ALL SELECT 'payment_date', count(*) - count(payment_date) FROM cleaned_payments
    UNION ALL SELECT 'amount', count(*) - count(amount) FROM cleaned_payments
)
SELECT
    table_name,
    column_name,
    rows_checked,
    missing_rows,
    coalesce(null_rows - missing_rows, 0) AS unreadable_rows
FROM (
    SELECT *, unnest(map_keys(counts)) AS column_name, unnest(map_values(counts)) AS missing_rows
    FROM missing
)
LEFT JOIN null_when_cleaned USING (column_name)
