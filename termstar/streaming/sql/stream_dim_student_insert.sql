-- All columns but the surrogate key, whose values are open.
SELECT *, 'students' AS source_table FROM student_members
UNION ALL
SELECT *, 'students_next' FROM student_members_next ANTI JOIN student_members USING (student_id)
