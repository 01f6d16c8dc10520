-- All columns but the surrogate keys, whose values are open.
SELECT *, 1 AS added_in_run FROM accepted_courses
UNION ALL
SELECT *, 2 FROM accepted_courses_next ANTI JOIN accepted_courses USING (course_id)
