WITH allotted AS (
    SELECT DISTINCT ON (payment_id) enrolment_id, payment_date, payment_amount
    FROM fact
    WHERE payment_id IS NOT NULL
    ORDER BY enrolment_date DESC, enrolment_id DESC
)
SELECT
    enrolment_id,
    student_id,
    course_id,
    strftime(enrolment_date, '%Y%m%d')::INTEGER AS date_key,
    semester,
    status AS enrolment_status,
    count(payment_date) AS payment_count,
    coalesce(sum(payment_amount), 0)::DECIMAL(22, 2) AS payment_amount,
    max(payment_date) AS last_payment_date
FROM accepted_enrolments
LEFT JOIN allotted USING (enrolment_id)
GROUP BY ALL
