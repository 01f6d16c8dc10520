SELECT DISTINCT *
FROM sound_payments
SEMI JOIN accepted_students USING (student_id)
SEMI JOIN accepted_courses USING (course_id)
