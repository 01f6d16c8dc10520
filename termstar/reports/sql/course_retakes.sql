SELECT
    enrolment_id,
    student_id,
    course_id,
    semester,
    status,
    (row_number() OVER attempts)::INTEGER AS attempt,
    lag(enrolment_id) OVER attempts AS previous_enrolment_id,
    lag(status) OVER attempts AS previous_status,
    (enrolment_date - lag(enrolment_date) OVER attempts)::INTEGER AS days_since_previous
FROM accepted_enrolments
WINDOW attempts AS (PARTITION BY student_id, course_id ORDER BY enrolment_date, enrolment_id)
QUALIFY attempt > 1
