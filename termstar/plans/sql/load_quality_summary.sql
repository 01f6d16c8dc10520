-- How many rows survive each stage of validation. The rows lost at a stage have its reason.
WITH survivors(table_name, counts) AS (
    SELECT 'students', [
        (SELECT count(*) FROM students),
        (SELECT count(*) FROM students),
        (SELECT count(student_id || first_name || last_name) FROM cleaned_students),
        (SELECT count(*) FROM sound_students),
        (SELECT count(*) FROM accepted_students)
    ]
    UNION ALL SELECT 'courses', [
        (SELECT count(*) FROM courses),
        (SELECT count(*) FROM courses),
        (SELECT count(course_id || course_code || course_name) FROM cleaned_courses),
        (SELECT count(*) FROM sound_courses),
        (SELECT count(*) FROM kept_courses),
        (SELECT count(*) FROM accepted_courses)
    ]
    UNION ALL SELECT 'enrolments', [
        (SELECT count(*) FROM enrolments),
        (SELECT count(*) FROM enrolments),
        (SELECT count(*) FROM cleaned_enrolments WHERE COLUMNS(*) IS NOT NULL),
        (SELECT count(*) FROM sound_enrolments),
        (SELECT count(*) FROM kept_enrolments),
        (SELECT count(*) FROM kept_enrolments),
        (SELECT count(*) FROM kept_enrolments SEMI JOIN accepted_students USING (student_id)),
        (SELECT count(*) FROM accepted_enrolments)
    ]
    UNION ALL SELECT 'payments', [
        (SELECT count(*) FROM payments),
        (
            SELECT count(*) FROM payments
            ANTI JOIN readings ON raw = amount AND is_number AND money IS NULL
        ),
        (SELECT count(*) FROM cleaned_payments WHERE COLUMNS(* EXCLUDE payment_method) IS NOT NULL),
        (SELECT count(*) FROM sound_payments),
        (SELECT count(*) FROM kept_payments),
        (SELECT count(*) FROM kept_payments),
        (SELECT count(*) FROM kept_payments SEMI JOIN accepted_students USING (student_id)),
        (SELECT count(*) FROM accepted_payments)
    ]
),
outcomes AS (
    SELECT table_name, counts[1] AS offered, 'accepted' AS outcome, counts[-1] AS row_count
    FROM survivors
    UNION ALL
    SELECT
        table_name,
        counts[1],
        unnest([
            'amount_overflow', 'required', 'too_long', 'repeated_id', 'repeated_code',
            'unknown_student', 'unknown_course'
        ]),
        unnest([counts[stage] - counts[stage + 1] FOR stage IN range(1, 8)])
    FROM survivors
)
SELECT table_name, outcome, row_count, row_count / offered AS share
FROM outcomes
WHERE row_count > 0
