-- All columns but the surrogate keys, whose values are open.
SELECT *, 1 AS added_in_run FROM student_members
UNION ALL
SELECT *, 2 FROM student_members_next ANTI JOIN student_members USING (student_id)
