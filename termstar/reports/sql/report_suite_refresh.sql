WITH all_courses AS (
    FROM accepted_courses
    UNION ALL FROM accepted_courses_next ANTI JOIN accepted_courses USING (course_id)
),
named AS (FROM fact_next JOIN all_courses USING (course_id)),
earnings AS (SELECT sum(payment_amount) AS revenue FROM named GROUP BY course_code, course_name),
totals(report, row_count, revenue) AS (
    SELECT 'enrolments_per_semester', count(DISTINCT semester), NULL FROM named
    UNION ALL
    SELECT 'average_student_load', count(DISTINCT semester), NULL FROM named
    UNION ALL
    SELECT 'revenue_per_course', count(*), sum(revenue) FROM earnings
    UNION ALL
    SELECT 'top_five_courses_by_revenue', count(*), sum(revenue)
    FROM (FROM earnings ORDER BY revenue DESC LIMIT 5)
    UNION ALL
    SELECT 'monthly_revenue', count(DISTINCT date_key // 100), sum(payment_amount) FROM named
    UNION ALL
    SELECT
        'course_rank_in_semester',
        count(DISTINCT (semester, course_code, course_name)),
        sum(payment_amount)
    FROM named
)
SELECT report, row_count, revenue::DECIMAL(22, 2) AS total_revenue FROM totals
