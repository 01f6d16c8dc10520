SELECT course_code, course_id, course_name, count(*) OVER (PARTITION BY course_code) AS courses
FROM (
    FROM accepted_courses_delta
    UNION ALL FROM accepted_courses ANTI JOIN accepted_courses_delta USING (course_id)
)
QUALIFY count(*) OVER (PARTITION BY course_code) > 1
