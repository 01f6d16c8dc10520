-- All columns but the surrogate keys, whose values are open.
SELECT
    date_key,
    enrolment_id,
    payment_id,
    student_id,
    course_id,
    payment_amount,
    enrolment_status,
    semester
FROM fact
