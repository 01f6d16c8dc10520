WITH cells AS (
    SELECT 'students' AS table_name, date_of_birth AS raw FROM students
    UNION ALL SELECT 'enrolments', enrolment_date FROM enrolments
    UNION ALL SELECT 'payments', payment_date FROM payments
)
SELECT
    table_name,
    raw AS raw_text,
    CASE WHEN text IS NULL THEN 'missing' WHEN day IS NULL THEN 'unreadable' ELSE 'date' END
        AS outcome,
    day AS parsed_date,
    count(*) AS row_count
FROM cells
JOIN readings USING (raw)
GROUP BY ALL
