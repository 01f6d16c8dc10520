WITH earnings AS (
    SELECT semester, course_code, course_name, sum(payment_amount)::DECIMAL(22, 2) AS total_revenue
    FROM fact
    JOIN accepted_courses USING (course_id)
    GROUP BY ALL
)
SELECT *, (rank() OVER best_first)::INTEGER AS revenue_rank_in_semester
FROM earnings
WINDOW best_first AS (PARTITION BY semester ORDER BY total_revenue DESC)
