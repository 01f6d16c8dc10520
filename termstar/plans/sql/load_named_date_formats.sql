WITH respelt AS (
    SELECT raw, day, TRY_CAST(CASE
        WHEN regexp_full_match(raw, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN concat_ws('-', raw[7:10], raw[4:5], raw[1:2])
        WHEN regexp_full_match(raw, '[0-9]{8}') THEN concat_ws('-', raw[1:4], raw[5:6], raw[7:8])
        WHEN regexp_full_match(raw, '[0-9]{4}(-[0-9]{2}){2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
            THEN raw[1:10]
    END AS DATE) AS named
    FROM readings
),
days AS (
    SELECT raw, if(named BETWEEN DATE '1677-09-22' AND DATE '2262-04-11', named, day) AS day
    FROM respelt
),
dated_students AS (
    SELECT DISTINCT ON (student_id) student_id, days.day
    FROM students
    JOIN readings AS a ON a.raw = first_name AND a.text IS NOT NULL AND a.unpadded <= 100
    JOIN readings AS b ON b.raw = last_name AND b.text IS NOT NULL AND b.unpadded <= 100
    LEFT JOIN days ON days.raw = date_of_birth
    WHERE student_id IS NOT NULL
        AND coalesce(length(rtrim(gender, ' ')), 0) <= 20
        AND coalesce(length(rtrim(country, ' ')), 0) <= 100
    ORDER BY left(first_name, 100), left(last_name, 100), days.day NULLS LAST
),
dated_enrolments AS (
    SELECT DISTINCT ON (enrolment_id) enrolment_id AS row_id, student_id, course_id, days.day
    FROM enrolments
    JOIN days ON days.raw = enrolment_date AND days.day IS NOT NULL
    JOIN readings AS a ON a.raw = semester AND a.text IS NOT NULL AND a.unpadded <= 20
    JOIN readings AS b ON b.raw = status AND b.text IS NOT NULL AND b.unpadded <= 20
    WHERE COLUMNS('_id$') IS NOT NULL
    ORDER BY student_id, course_id, days.day
),
dated_payments AS (
    SELECT DISTINCT ON (payment_id) payment_id, student_id, course_id, days.day
    FROM payments
    JOIN days ON days.raw = payment_date AND days.day IS NOT NULL
    JOIN readings ON readings.raw = amount AND money IS NOT NULL
    WHERE COLUMNS('_id$') IS NOT NULL AND coalesce(length(rtrim(payment_method, ' ')), 0) <= 50
    ORDER BY student_id, course_id, days.day
)
SELECT 'students' AS table_name, student_id AS row_id, student_id, day AS stored_date
FROM dated_students
UNION ALL
SELECT table_name, row_id, student_id, day
FROM (
    SELECT 'enrolments' AS table_name, * FROM dated_enrolments
    UNION ALL SELECT 'payments', * FROM dated_payments
)
SEMI JOIN accepted_students USING (student_id) SEMI JOIN accepted_courses USING (course_id)
