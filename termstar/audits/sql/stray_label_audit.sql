WITH labels(table_name, column_name, spelling) AS (
    SELECT 'students', 'gender', gender FROM accepted_students
    UNION ALL SELECT 'students', 'country', country FROM accepted_students
    UNION ALL SELECT 'courses', 'department', department FROM accepted_courses
    UNION ALL SELECT 'courses', 'level', level FROM accepted_courses
    UNION ALL SELECT 'enrolments', 'semester', semester FROM accepted_enrolments
    UNION ALL SELECT 'enrolments', 'status', status FROM accepted_enrolments
    UNION ALL SELECT 'payments', 'payment_method', payment_method FROM accepted_payments
),
spellings AS (
    SELECT *, count(*) AS row_count FROM labels WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT
    *,
    first(spelling) OVER same_label AS usual_spelling,
    first(row_count) OVER same_label AS usual_row_count
FROM spellings
WINDOW same_label AS (
    PARTITION BY
        table_name,
        column_name,
        translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
