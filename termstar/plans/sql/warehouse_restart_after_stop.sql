SELECT
    unnest(['before', 'stopped']) AS stage,
    (SELECT count(*) FROM accepted_enrolments) AS enrolment_rows,
    (SELECT count(*) FROM accepted_payments) AS payment_rows,
    (SELECT count(*) FROM accepted_students) AS dim_student_rows,
    (SELECT count(*) FROM accepted_courses) AS dim_course_rows,
    (SELECT count(*) FROM date_members) AS dim_date_rows,
    (SELECT count(*) FROM fact) AS fact_rows,
    (SELECT coalesce(sum(payment_amount), 0) FROM fact)::DECIMAL(22, 2) AS total_revenue
UNION ALL
SELECT
    'restarted',
    (SELECT count(*) FROM accepted_enrolments_next),
    (SELECT count(*) FROM accepted_payments_next),
    (SELECT count(*) FROM accepted_students FULL JOIN accepted_students_next USING (student_id)),
    (SELECT count(*) FROM accepted_courses FULL JOIN accepted_courses_next USING (course_id)),
    (SELECT count(*) FROM date_members FULL JOIN date_members_next USING (date_key)),
    (SELECT count(*) FROM fact_next),
    (SELECT coalesce(sum(payment_amount), 0) FROM fact_next)::DECIMAL(22, 2)
