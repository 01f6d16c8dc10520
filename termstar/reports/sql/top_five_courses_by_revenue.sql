WITH earnings AS (
    SELECT course_code, course_name, sum(payment_amount)::DECIMAL(22, 2) AS total_revenue
    FROM fact
    JOIN accepted_courses USING (course_id)
    GROUP BY ALL
)
SELECT
    *,
    (SELECT 1 + count(*) FROM earnings WHERE total_revenue > own.total_revenue)::INTEGER
        AS revenue_rank
FROM earnings AS own
ORDER BY revenue_rank, course_code
LIMIT 5
