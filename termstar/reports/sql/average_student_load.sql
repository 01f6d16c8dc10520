SELECT semester, count(*) / count(DISTINCT student_id) AS avg_courses_per_student
FROM fact
GROUP BY ALL
