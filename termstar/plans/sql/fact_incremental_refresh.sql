WITH merged_enrolments AS (
    FROM accepted_enrolments_next
    UNION ALL FROM accepted_enrolments ANTI JOIN accepted_enrolments_next USING (enrolment_id)
),
merged_payments AS (
    FROM accepted_payments_next
    UNION ALL FROM accepted_payments ANTI JOIN accepted_payments_next USING (payment_id)
),
both_facts AS (
    SELECT false AS refreshed, semester, payment_amount FROM fact
    UNION ALL
    SELECT true, semester, amount
    FROM merged_enrolments AS e
    LEFT JOIN merged_payments AS p
        ON (e.student_id, e.course_id) = (p.student_id, p.course_id)
        AND enrolment_date <= payment_date
)
SELECT
    semester,
    count(*) FILTER (NOT refreshed) AS rows_before,
    coalesce(sum(payment_amount) FILTER (NOT refreshed), 0)::DECIMAL(22, 2) AS revenue_before,
    count(*) FILTER (refreshed) AS rows_after,
    coalesce(sum(payment_amount) FILTER (refreshed), 0)::DECIMAL(22, 2) AS revenue_after
FROM both_facts
GROUP BY semester
