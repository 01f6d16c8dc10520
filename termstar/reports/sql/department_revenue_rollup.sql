SELECT
    (3 - grouping(department) - grouping(level) - grouping(semester))::INTEGER AS depth,
    department,
    level,
    semester,
    count(DISTINCT enrolment_id) AS enrolments,
    count(DISTINCT student_id) AS students,
    sum(payment_amount)::DECIMAL(22, 2) AS total_revenue
FROM fact
JOIN accepted_courses USING (course_id)
GROUP BY ROLLUP (department, level, semester)
HAVING count(*) > 0
