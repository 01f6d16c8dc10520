SELECT year, month, month_name, sum(payment_amount)::DECIMAL(22, 2) AS total_revenue
FROM fact
JOIN date_members USING (date_key)
GROUP BY ALL
