SELECT
    payment_id,
    amount AS raw_amount,
    money AS amount,
    CASE
        WHEN text IS NULL THEN 'missing'
        WHEN NOT is_number THEN 'unreadable'
        WHEN money IS NULL THEN 'overflow'
        WHEN money <> number THEN 'rounded'
        ELSE 'exact'
    END AS outcome
FROM payments
LEFT JOIN readings ON raw = amount
