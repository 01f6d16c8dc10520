WITH earnings AS (
    SELECT semester, course_code, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_revenue
    FROM accepted_enrolments AS e
    JOIN accepted_courses USING (course_id)
    LEFT JOIN (SELECT DISTINCT * FROM sound_payments) AS p
        ON (e.student_id, e.course_id) = (p.student_id, p.course_id)
        AND enrolment_date <= payment_date
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY semester ORDER BY total_revenue DESC))::INTEGER AS revenue_rank
FROM earnings
QUALIFY row_number() OVER (PARTITION BY semester ORDER BY total_revenue DESC, course_code) <= 5
