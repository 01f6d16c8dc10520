WITH groups AS (
    SELECT
        year,
        quarter,
        country,
        gender,
        count(DISTINCT student_id) AS students,
        sum(payment_amount)::DECIMAL(22, 2) AS total_revenue
    FROM fact
    JOIN date_members USING (date_key)
    JOIN student_members USING (student_id)
    GROUP BY ALL
)
SELECT
    *,
    total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY year, quarter), 0) AS revenue_share
FROM groups
