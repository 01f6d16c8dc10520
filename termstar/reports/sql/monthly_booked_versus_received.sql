WITH months AS (
    SELECT unnest(
        generate_series(date_trunc('month', min(date_actual)), max(date_actual), INTERVAL 1 MONTH)
    )::DATE AS month_start
    FROM date_members
),
sums AS (
    SELECT
        month_start,
        (
            SELECT coalesce(sum(payment_amount), 0) FROM fact
            WHERE date_trunc('month', enrolment_date) = month_start
        )::DECIMAL(22, 2) AS booked,
        (
            SELECT coalesce(sum(amount), 0) FROM accepted_payments
            WHERE date_trunc('month', payment_date) = month_start
        )::DECIMAL(22, 2) AS received
    FROM months
)
SELECT
    *,
    (sum(booked - received) OVER by_month)::DECIMAL(22, 2) AS running_difference,
    lag(booked, 12) OVER by_month AS booked_year_before
FROM sums
WINDOW by_month AS (ORDER BY month_start)
