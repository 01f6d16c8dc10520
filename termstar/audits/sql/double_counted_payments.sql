SELECT
    payment_id,
    student_id,
    course_id,
    payment_amount AS amount,
    count(*) AS enrolments_matched,
    (sum(payment_amount) - payment_amount)::DECIMAL(22, 2) AS excess_amount
FROM fact
WHERE payment_id IS NOT NULL
GROUP BY payment_id, student_id, course_id, payment_amount
HAVING count(*) > 1
