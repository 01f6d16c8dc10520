WITH ledger AS (
    SELECT *, false AS added FROM accepted_payments
    UNION ALL
    SELECT *, true FROM accepted_payments_next ANTI JOIN accepted_payments USING (payment_id)
)
SELECT
    year(payment_date)::INTEGER AS year,
    month(payment_date)::INTEGER AS month,
    count(*) FILTER (NOT added) AS rows_before,
    sum(if(added, 0, amount))::DECIMAL(22, 2) AS amount_before,
    count(*) FILTER (added) AS rows_added,
    sum(if(added, amount, 0))::DECIMAL(22, 2) AS amount_added,
    count(*) AS rows_after,
    sum(amount)::DECIMAL(22, 2) AS amount_after
FROM ledger
GROUP BY ALL
