WITH files AS (
    SELECT DISTINCT file_name, split_part(file_name, '/', 1) AS table_name
    FROM csv_lines
    WHERE regexp_matches(file_name, '^(students|courses|enrolments|payments)/')
),
records(file_name, lacks_id, lacks_date, amount) AS (
    SELECT file_name, student_id IS NULL, date_of_birth IS NULL, NULL FROM cleaned_students_csv
    UNION ALL
    SELECT file_name, course_id IS NULL, false, NULL FROM cleaned_courses_csv
    UNION ALL
    SELECT file_name, enrolment_id IS NULL, enrolment_date IS NULL, NULL FROM cleaned_enrolments_csv
    UNION ALL
    SELECT file_name, payment_id IS NULL, payment_date IS NULL, amount FROM cleaned_payments_csv
)
SELECT
    file_name,
    table_name,
    count(lacks_id) AS records,
    (SELECT count(*) FROM csv_body WHERE malformed AND file_name = files.file_name)
        AS malformed_lines,
    count(*) FILTER (lacks_id) AS null_ids,
    count(*) FILTER (lacks_date) AS null_dates,
    sum(amount)::DECIMAL(22, 2) AS total_amount
FROM files
LEFT JOIN records USING (file_name)
GROUP BY file_name, table_name
