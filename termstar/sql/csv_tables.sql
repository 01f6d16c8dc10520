-- The CSV delivery, from its lines to four raw tables like those of an extract.
csv_split AS (
    SELECT
        file_name,
        split_part(file_name, '/', 1) AS table_name,
        is_header,
        regexp_full_match(text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_formed,
        [
            if(field LIKE ',"%', replace(field[3:-2], '""', '"'), field[2:])
            FOR field IN regexp_extract_all(',' || text, ',("([^"]|"")*"|[^",]*)')
        ] AS fields
    FROM (
        SELECT
            file_name,
            line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
            if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS text
        FROM csv_lines
        WHERE trim(line_text, ' ') <> '' AND contains(file_name, '/')
    )
),
csv_body AS (
    SELECT
        file_name,
        line.table_name,
        line.fields,
        head.fields AS header,
        NOT (line.well_formed AND head.well_formed AND len(line.fields) <= len(head.fields))
            AS malformed
    FROM csv_split AS line
    JOIN csv_split AS head USING (file_name)
    WHERE head.is_header AND NOT line.is_header
),
csv_records AS (
    SELECT *, [if(regexp_full_match(f, '[+-]?[0-9]+'), f, NULL) FOR f IN fields] AS integers
    FROM csv_body
    WHERE NOT malformed
),
students_csv AS (
    SELECT
        file_name,
        TRY_CAST(integers[list_position(header, 'student_id')] AS BIGINT) AS student_id,
        fields[list_position(header, 'first_name')] AS first_name,
        fields[list_position(header, 'last_name')] AS last_name,
        fields[list_position(header, 'date_of_birth')] AS date_of_birth,
        fields[list_position(header, 'gender')] AS gender,
        fields[list_position(header, 'country')] AS country,
        list_contains(header, 'date_of_birth') AS has_birth_column
    FROM csv_records
    WHERE table_name = 'students'
),
courses_csv AS (
    SELECT
        file_name,
        TRY_CAST(integers[list_position(header, 'course_id')] AS BIGINT) AS course_id,
        fields[list_position(header, 'course_code')] AS course_code,
        fields[list_position(header, 'course_name')] AS course_name,
        fields[list_position(header, 'department')] AS department,
        TRY_CAST(integers[list_position(header, 'credit_points')] AS INTEGER) AS credit_points,
        fields[list_position(header, 'level')] AS level
    FROM csv_records
    WHERE table_name = 'courses'
),
enrolments_csv AS (
    SELECT
        file_name,
        TRY_CAST(integers[list_position(header, 'enrolment_id')] AS BIGINT) AS enrolment_id,
        TRY_CAST(integers[list_position(header, 'student_id')] AS BIGINT) AS student_id,
        TRY_CAST(integers[list_position(header, 'course_id')] AS BIGINT) AS course_id,
        fields[list_position(header, 'enrolment_date')] AS enrolment_date,
        fields[list_position(header, 'semester')] AS semester,
        fields[list_position(header, 'status')] AS status
    FROM csv_records
    WHERE table_name = 'enrolments'
),
payments_csv AS (
    SELECT
        file_name,
        TRY_CAST(integers[list_position(header, 'payment_id')] AS BIGINT) AS payment_id,
        TRY_CAST(integers[list_position(header, 'student_id')] AS BIGINT) AS student_id,
        TRY_CAST(integers[list_position(header, 'course_id')] AS BIGINT) AS course_id,
        fields[list_position(header, 'payment_date')] AS payment_date,
        fields[list_position(header, 'amount')] AS amount,
        fields[list_position(header, 'payment_method')] AS payment_method
    FROM csv_records
    WHERE table_name = 'payments'
)
