WITH sizes(table_name, first_accepted, later_offered, later_accepted) AS (
    VALUES
        (
            'students',
            (SELECT count(*) FROM accepted_students),
            (SELECT count(*) FROM students_next),
            (SELECT count(*) FROM accepted_students_next)
        ),
        (
            'courses',
            (SELECT count(*) FROM accepted_courses),
            (SELECT count(*) FROM courses_next),
            (SELECT count(*) FROM accepted_courses_next)
        ),
        (
            'enrolments',
            (SELECT count(*) FROM accepted_enrolments),
            (SELECT count(*) FROM enrolments_next),
            (SELECT count(*) FROM accepted_enrolments_next)
        ),
        (
            'payments',
            (SELECT count(*) FROM accepted_payments),
            (SELECT count(*) FROM payments_next),
            (SELECT count(*) FROM accepted_payments_next)
        )
)
SELECT
    1 AS run,
    table_name,
    first_accepted AS offered_rows,
    0::BIGINT AS violating_rows,
    true AS passed,
    first_accepted AS stored_rows
FROM sizes
UNION ALL
SELECT
    2,
    table_name,
    later_offered,
    later_offered - later_accepted,
    bool_and(later_offered = later_accepted) OVER () AS passed,
    if(passed, later_accepted, first_accepted)
FROM sizes
