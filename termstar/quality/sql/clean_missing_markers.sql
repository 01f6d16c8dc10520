WITH cells AS (
    SELECT 'students' AS table_name, column_name, raw FROM students
    UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (first_name, last_name, date_of_birth, gender, country)
    )
    UNION ALL
    SELECT 'courses', column_name, raw FROM courses
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (course_code, course_name, department, level))
    UNION ALL
    SELECT 'enrolments', column_name, raw FROM enrolments
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (enrolment_date, semester, status))
    UNION ALL
    SELECT 'payments', column_name, raw FROM payments
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (payment_date, amount, payment_method))
)
SELECT table_name, column_name, coalesce(raw, '(null)') AS marker, count(*) AS row_count
FROM cells
LEFT JOIN readings USING (raw)
WHERE text IS NULL
GROUP BY ALL
