WITH earnings AS (
    SELECT student_id, country, sum(payment_amount)::DECIMAL(22, 2) AS total_revenue
    FROM fact
    JOIN student_members USING (student_id)
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (ORDER BY total_revenue DESC) AS overall_rank,
    rank() OVER (PARTITION BY country ORDER BY total_revenue DESC) AS country_rank,
    (1 + 10 * (overall_rank - 1) // count(*) OVER ())::INTEGER AS decile
FROM earnings
