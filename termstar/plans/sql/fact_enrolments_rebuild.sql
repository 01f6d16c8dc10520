-- All columns but the fact's own id, whose values are open.
WITH all_students AS (
    FROM student_members
    UNION ALL FROM student_members_next ANTI JOIN student_members USING (student_id)
),
all_courses AS (
    FROM accepted_courses
    UNION ALL FROM accepted_courses_next ANTI JOIN accepted_courses USING (course_id)
)
SELECT
    enrolment_id,
    payment_id,
    date_key,
    full_name,
    country,
    course_code,
    course_name,
    payment_amount,
    enrolment_status,
    semester
FROM fact_next
JOIN all_students USING (student_id)
JOIN all_courses USING (course_id)
