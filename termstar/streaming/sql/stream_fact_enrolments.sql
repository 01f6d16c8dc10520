SELECT
    enrolment_id,
    payment_id,
    e.student_id,
    e.course_id,
    enrolment_date,
    semester,
    status AS enrolment_status,
    coalesce(amount, 0)::DECIMAL(12, 2) AS payment_amount
FROM (SELECT DISTINCT * FROM sound_enrolments) AS e
LEFT JOIN (SELECT DISTINCT * FROM sound_payments) AS p
    ON (e.student_id, e.course_id) = (p.student_id, p.course_id) AND enrolment_date <= payment_date
