WITH firsts AS (
    SELECT DISTINCT ON (enrolment_id)
        semester, payment_method, (payment_date - enrolment_date)::INTEGER AS wait
    FROM fact
    WHERE payment_id IS NOT NULL
    ORDER BY payment_date, payment_id
)
SELECT
    semester,
    payment_method,
    count(*) AS enrolments,
    avg(wait) AS mean_days,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_days,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_days
FROM firsts
GROUP BY semester, payment_method
