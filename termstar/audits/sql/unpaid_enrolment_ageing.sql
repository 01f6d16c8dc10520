WITH unpaid AS (
    SELECT *, DATE '2023-08-31' - enrolment_date AS age
    FROM accepted_enrolments
    ANTI JOIN (FROM matches WHERE payment_date <= DATE '2023-08-31') USING (enrolment_id)
)
SELECT
    department,
    status,
    CASE
        WHEN age <= 30 THEN '0-30'
        WHEN age <= 90 THEN '31-90'
        WHEN age <= 180 THEN '91-180'
        WHEN age <= 365 THEN '181-365'
        ELSE 'over 365'
    END AS age_band,
    count(*) AS enrolments,
    count(DISTINCT student_id) AS students,
    min(enrolment_date) AS oldest_date
FROM unpaid
JOIN accepted_courses USING (course_id)
WHERE age >= 0
GROUP BY ALL
