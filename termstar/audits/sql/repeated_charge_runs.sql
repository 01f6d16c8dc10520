WITH charges AS (FROM accepted_payments WHERE amount > 0),
run_starts AS (
    SELECT DISTINCT student_id, course_id, amount, payment_date AS first_date
    FROM charges AS own
    WHERE NOT EXISTS (
        FROM charges
        WHERE student_id = own.student_id
            AND course_id = own.course_id
            AND amount = own.amount
            AND own.payment_date - payment_date BETWEEN 1 AND 3
    )
),
members AS (
    SELECT student_id, course_id, amount, payment_id, payment_date, max(first_date) AS first_date
    FROM charges
    JOIN run_starts USING (student_id, course_id, amount)
    WHERE first_date <= payment_date
    GROUP BY ALL
)
SELECT
    min(payment_id) AS first_payment_id,
    student_id,
    course_id,
    amount,
    first_date,
    max(payment_date) AS last_date,
    count(*) AS payment_count,
    (sum(amount) - amount)::DECIMAL(22, 2) AS excess_amount
FROM members
GROUP BY student_id, course_id, amount, first_date
HAVING count(*) > 1
