-- One extract, from its raw tables to the accepted rows, the dimensions' members and the fact.
texts$suffix AS (
    SELECT unnest([first_name, last_name, date_of_birth, gender, country]) AS raw
    FROM students$suffix
    UNION SELECT unnest([course_code, course_name, department, level]) FROM courses$suffix
    UNION SELECT unnest([enrolment_date, semester, status]) FROM enrolments$suffix
    UNION SELECT unnest([payment_date, amount, payment_method]) FROM payments$suffix
),
-- What each raw text means as text, as a date and as an amount.
readings$suffix AS (
    SELECT
        raw,
        if(
            raw IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ),
            NULL,
            raw
        ) AS text,
        length(rtrim(raw, ' ')) AS unpadded,
        CASE
            WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                AND TRY_CAST(raw AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
            THEN TRY_CAST(raw AS DATE)
        END AS day,
        regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AS is_number,
        if(is_number, TRY_CAST(trim(raw, ' ') AS DECIMAL(38, 24)), NULL) AS number,
        TRY_CAST(round(number, 2) AS DECIMAL(12, 2)) AS money
    FROM texts$suffix
),
cleaned_students$suffix AS (
    SELECT source.* REPLACE (
        left(a.text, greatest(100, a.unpadded)) AS first_name,
        left(b.text, greatest(100, b.unpadded)) AS last_name,
        c.day AS date_of_birth,
        left(d.text, greatest(20, d.unpadded)) AS gender,
        left(e.text, greatest(100, e.unpadded)) AS country
    )
    FROM students$suffix AS source
    LEFT JOIN readings$suffix AS a ON a.raw = first_name
    LEFT JOIN readings$suffix AS b ON b.raw = last_name
    LEFT JOIN readings$suffix AS c ON c.raw = date_of_birth
    LEFT JOIN readings$suffix AS d ON d.raw = gender
    LEFT JOIN readings$suffix AS e ON e.raw = country
),
cleaned_courses$suffix AS (
    SELECT source.* REPLACE (
        left(a.text, greatest(20, a.unpadded)) AS course_code,
        left(b.text, greatest(255, b.unpadded)) AS course_name,
        left(c.text, greatest(100, c.unpadded)) AS department,
        left(d.text, greatest(50, d.unpadded)) AS level
    )
    FROM courses$suffix AS source
    LEFT JOIN readings$suffix AS a ON a.raw = course_code
    LEFT JOIN readings$suffix AS b ON b.raw = course_name
    LEFT JOIN readings$suffix AS c ON c.raw = department
    LEFT JOIN readings$suffix AS d ON d.raw = level
),
cleaned_enrolments$suffix AS (
    SELECT source.* REPLACE (
        a.day AS enrolment_date,
        left(b.text, greatest(20, b.unpadded)) AS semester,
        left(c.text, greatest(20, c.unpadded)) AS status
    )
    FROM enrolments$suffix AS source
    LEFT JOIN readings$suffix AS a ON a.raw = enrolment_date
    LEFT JOIN readings$suffix AS b ON b.raw = semester
    LEFT JOIN readings$suffix AS c ON c.raw = status
),
cleaned_payments$suffix AS (
    SELECT source.* REPLACE (
        a.day AS payment_date,
        b.money AS amount,
        left(c.text, greatest(50, c.unpadded)) AS payment_method
    )
    FROM payments$suffix AS source
    LEFT JOIN readings$suffix AS a ON a.raw = payment_date
    LEFT JOIN readings$suffix AS b ON b.raw = amount
    LEFT JOIN readings$suffix AS c ON c.raw = payment_method
),
sound_students$suffix AS (
    SELECT * FROM cleaned_students$suffix
    WHERE student_id IS NOT NULL
        AND length(first_name) <= 100
        AND length(last_name) <= 100
        AND coalesce(length(gender), 0) <= 20
        AND coalesce(length(country), 0) <= 100
),
sound_courses$suffix AS (
    SELECT * FROM cleaned_courses$suffix
    WHERE course_id IS NOT NULL
        AND length(course_code) <= 20
        AND length(course_name) <= 255
        AND coalesce(length(department), 0) <= 100
        AND coalesce(length(level), 0) <= 50
),
sound_enrolments$suffix AS (
    SELECT * FROM cleaned_enrolments$suffix
    WHERE COLUMNS(*) IS NOT NULL AND length(semester) <= 20 AND length(status) <= 20
),
sound_payments$suffix AS (
    SELECT * FROM cleaned_payments$suffix
    WHERE COLUMNS(* EXCLUDE payment_method) IS NOT NULL
        AND coalesce(length(payment_method), 0) <= 50
),
accepted_students$suffix AS (
    SELECT DISTINCT ON (student_id) * FROM sound_students$suffix
    ORDER BY first_name, last_name, date_of_birth NULLS LAST, gender NULLS LAST, country NULLS LAST
),
kept_courses$suffix AS (
    SELECT DISTINCT ON (course_id) * FROM sound_courses$suffix
    ORDER BY
        course_code, course_name, department NULLS LAST, credit_points NULLS LAST, level NULLS LAST
),
accepted_courses$suffix AS (
    SELECT DISTINCT ON (course_code) * FROM kept_courses$suffix ORDER BY course_id
),
kept_enrolments$suffix AS (
    SELECT DISTINCT ON (enrolment_id) * FROM sound_enrolments$suffix
    ORDER BY student_id, course_id, enrolment_date, semester, status
),
kept_payments$suffix AS (
    SELECT DISTINCT ON (payment_id) * FROM sound_payments$suffix
    ORDER BY student_id, course_id, payment_date, amount, payment_method NULLS LAST
),
accepted_enrolments$suffix AS (
    SELECT * FROM kept_enrolments$suffix
    WHERE student_id IN (SELECT student_id FROM accepted_students$suffix)
        AND course_id IN (SELECT course_id FROM accepted_courses$suffix)
),
accepted_payments$suffix AS (
    SELECT * FROM kept_payments$suffix
    WHERE student_id IN (SELECT student_id FROM accepted_students$suffix)
        AND course_id IN (SELECT course_id FROM accepted_courses$suffix)
),
student_members$suffix AS (
    SELECT student_id, first_name || ' ' || last_name AS full_name, gender, country
    FROM accepted_students$suffix
),
date_members$suffix AS (
    SELECT
        strftime(seen, '%Y%m%d')::INTEGER AS date_key,
        seen AS date_actual,
        day(seen)::INTEGER AS day,
        month(seen)::INTEGER AS month,
        year(seen)::INTEGER AS year,
        strftime(seen, '%b') AS month_name,
        quarter(seen)::INTEGER AS quarter
    FROM (
        SELECT enrolment_date AS seen FROM accepted_enrolments$suffix
        UNION SELECT payment_date FROM accepted_payments$suffix
    )
),
matches$suffix AS (
    SELECT enrolment_id, payment_id, payment_date, amount, payment_method
    FROM accepted_enrolments$suffix
    JOIN accepted_payments$suffix USING (student_id, course_id)
    WHERE payment_date >= enrolment_date
),
fact$suffix AS (
    SELECT
        * EXCLUDE (amount, status),
        strftime(enrolment_date, '%Y%m%d')::INTEGER AS date_key,
        status AS enrolment_status,
        coalesce(amount, 0)::DECIMAL(12, 2) AS payment_amount
    FROM accepted_enrolments$suffix
    LEFT JOIN matches$suffix USING (enrolment_id)
)
