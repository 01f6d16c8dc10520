SELECT payment_id, student_id, course_id, amount AS raw_amount
FROM payments
JOIN readings ON raw = amount
WHERE is_number AND money IS NULL
