SELECT
    payment_date,
    payment_method,
    count(*) AS payment_count,
    sum(if(amount > 0, amount, 0))::DECIMAL(22, 2) AS received,
    sum(if(amount < 0, amount, 0))::DECIMAL(22, 2) AS refunded,
    sum(amount)::DECIMAL(22, 2) AS net_amount
FROM (SELECT DISTINCT * FROM sound_payments)
GROUP BY ALL
