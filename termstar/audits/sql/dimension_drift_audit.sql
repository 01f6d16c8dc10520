WITH compared(dimension, natural_id, gone, attributes, stored, source) AS (
    SELECT
        'student',
        student_id,
        b.student_id IS NULL,
        ['full_name', 'gender', 'country'],
        [a.full_name, a.gender, a.country],
        [b.full_name, b.gender, b.country]
    FROM student_members AS a
    LEFT JOIN student_members_next AS b USING (student_id)
    UNION ALL
    SELECT
        'course',
        course_id,
        b.course_id IS NULL,
        ['course_code', 'course_name', 'department', 'credit_points', 'level'],
        [a.course_code, a.course_name, a.department, a.credit_points::VARCHAR, a.level],
        [b.course_code, b.course_name, b.department, b.credit_points::VARCHAR, b.level]
    FROM accepted_courses AS a
    LEFT JOIN accepted_courses_next AS b USING (course_id)
)
SELECT * FROM (
    SELECT
        dimension,
        natural_id,
        unnest(attributes) AS attribute,
        unnest(stored) AS stored_value,
        unnest(source) AS source_value
    FROM compared
    WHERE NOT gone
)
WHERE stored_value IS DISTINCT FROM source_value
UNION ALL
SELECT dimension, natural_id, 'gone', NULL, NULL FROM compared WHERE gone
