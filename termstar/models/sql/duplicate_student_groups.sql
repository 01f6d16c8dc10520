WITH RECURSIVE both_readings AS (FROM readings UNION FROM readings_next),
identities AS (
    SELECT DISTINCT
        student_id,
        [
            translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR name IN [a.text, b.text]
        ] AS names,
        c.day
    FROM (FROM students UNION ALL FROM students_next)
    JOIN both_readings AS a ON a.raw = first_name AND a.text IS NOT NULL
    JOIN both_readings AS b ON b.raw = last_name AND b.text IS NOT NULL
    JOIN both_readings AS c ON c.raw = date_of_birth AND c.day IS NOT NULL
),
links AS (
    SELECT DISTINCT a.student_id, b.student_id AS other_id
    FROM identities AS a
    JOIN identities AS b USING (names, day)
    WHERE a.student_id <> b.student_id
),
reachable AS (
    FROM links
    UNION
    SELECT reachable.student_id, links.other_id
    FROM reachable
    JOIN links ON links.student_id = reachable.other_id
)
SELECT student_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY student_id
