WITH cells(table_name, column_name, row_id, raw, max_length) AS (
    SELECT 'students', 'first_name', student_id, first_name, 100 FROM students
    UNION ALL SELECT 'students', 'last_name', student_id, last_name, 100 FROM students
    UNION ALL SELECT 'students', 'gender', student_id, gender, 20 FROM students
    UNION ALL SELECT 'students', 'country', student_id, country, 100 FROM students
    UNION ALL SELECT 'courses', 'course_code', course_id, course_code, 20 FROM courses
    UNION ALL SELECT 'courses', 'course_name', course_id, course_name, 255 FROM courses
    UNION ALL SELECT 'courses', 'department', course_id, department, 100 FROM courses
    UNION ALL SELECT 'courses', 'level', course_id, level, 50 FROM courses
    UNION ALL SELECT 'enrolments', 'semester', enrolment_id, semester, 20 FROM enrolments
    UNION ALL SELECT 'enrolments', 'status', enrolment_id, status, 20 FROM enrolments
    UNION ALL SELECT 'payments', 'payment_method', payment_id, payment_method, 50 FROM payments
)
SELECT table_name, column_name, row_id, length(rtrim(raw, ' '))::INTEGER AS text_length, max_length
FROM cells
WHERE text_length > max_length
