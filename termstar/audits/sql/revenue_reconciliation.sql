WITH entries AS (
    SELECT course_id, amount AS received FROM accepted_payments
    UNION ALL BY NAME
    SELECT course_id, amount AS unmatched
    FROM accepted_payments ANTI JOIN matches USING (payment_id)
    UNION ALL BY NAME
    SELECT course_id, payment_amount AS double_counted FROM fact
    QUALIFY row_number() OVER (PARTITION BY payment_id) > 1
    UNION ALL BY NAME
    SELECT course_id, payment_amount AS fact_revenue FROM fact
)
SELECT
    course_id,
    course_code,
    coalesce(sum(received), 0)::DECIMAL(22, 2) AS received,
    coalesce(sum(unmatched), 0)::DECIMAL(22, 2) AS unmatched,
    coalesce(sum(double_counted), 0)::DECIMAL(22, 2) AS double_counted,
    coalesce(sum(fact_revenue), 0)::DECIMAL(22, 2) AS fact_revenue
FROM entries
JOIN accepted_courses USING (course_id)
GROUP BY ALL
