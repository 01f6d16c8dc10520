SELECT
    enrolment_id,
    student_id,
    course_id,
    semester,
    count(*) AS fact_rows,
    sum(payment_amount)::DECIMAL(22, 2) AS total_amount,
    min(payment_date) AS first_payment_date,
    max(payment_date) AS last_payment_date
FROM fact
GROUP BY ALL
HAVING count(*) > 1
