SELECT course_code, course_name, sum(payment_amount)::DECIMAL(22, 2) AS total_revenue
FROM fact
JOIN accepted_courses USING (course_id)
GROUP BY ALL
