SELECT
    enrolment_id,
    student_id,
    full_name,
    course_code,
    date_key,
    month_name,
    semester,
    enrolment_status,
    payment_amount
FROM fact_csv
JOIN student_members_csv USING (student_id)
JOIN accepted_courses_csv USING (course_id)
JOIN date_members_csv USING (date_key)
