SELECT
    payment_id,
    student_id,
    course_id,
    payment_date,
    amount,
    if(count(enrolment_id) = 0, 'no_enrolment', 'before_enrolment') AS reason,
    min(enrolment_date - payment_date)::INTEGER AS days_early
FROM (FROM accepted_payments ANTI JOIN matches USING (payment_id))
LEFT JOIN accepted_enrolments USING (student_id, course_id)
GROUP BY ALL
