WITH first_names AS (
    FROM student_members
    UNION ALL FROM student_members_delta ANTI JOIN student_members USING (student_id)
),
first_codes AS (
    FROM accepted_courses
    UNION ALL FROM accepted_courses_delta ANTI JOIN accepted_courses USING (course_id)
),
changed_enrolments AS (
    FROM kept_enrolments_delta
    SEMI JOIN first_names USING (student_id) SEMI JOIN first_codes USING (course_id)
),
changed_payments AS (
    FROM kept_payments_delta
    SEMI JOIN first_names USING (student_id) SEMI JOIN first_codes USING (course_id)
),
merged_enrolments AS (
    FROM changed_enrolments
    UNION ALL FROM accepted_enrolments ANTI JOIN changed_enrolments USING (enrolment_id)
),
merged_payments AS (
    FROM changed_payments
    UNION ALL FROM accepted_payments ANTI JOIN changed_payments USING (payment_id)
)
SELECT
    enrolment_id,
    payment_id,
    e.student_id,
    e.course_id,
    full_name,
    course_code,
    strftime(enrolment_date, '%Y%m%d')::INTEGER AS date_key,
    semester,
    status AS enrolment_status,
    coalesce(amount, 0)::DECIMAL(12, 2) AS payment_amount
FROM merged_enrolments AS e
JOIN first_names USING (student_id)
JOIN first_codes USING (course_id)
LEFT JOIN merged_payments AS p
    ON e.student_id = p.student_id AND e.course_id = p.course_id AND enrolment_date <= payment_date
