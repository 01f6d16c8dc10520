WITH ids(table_name, row_id, row_count, versions) AS (
    SELECT 'students', student_id, count(*), count(DISTINCT s) FROM students AS s GROUP BY 2
    UNION ALL
    SELECT 'courses', course_id, count(*), count(DISTINCT c) FROM courses AS c GROUP BY 2
    UNION ALL
    SELECT 'enrolments', enrolment_id, count(*), count(DISTINCT e) FROM enrolments AS e GROUP BY 2
    UNION ALL
    SELECT 'payments', payment_id, count(*), count(DISTINCT p) FROM payments AS p GROUP BY 2
)
SELECT table_name, row_id, if(row_id IS NULL, 'null_id', 'repeated') AS problem, row_count, versions
FROM ids
WHERE row_id IS NULL OR row_count > 1
