WITH codes AS (
    SELECT 'courses' AS table_name, text AS course_code, course_id
    FROM courses JOIN readings ON raw = course_code
    UNION ALL
    SELECT 'courses_next', text, course_id
    FROM courses_next JOIN readings_next ON raw = course_code
)
SELECT
    table_name,
    course_code,
    count(*) AS row_count,
    count(DISTINCT course_id) AS distinct_ids,
    min(course_id) AS lowest_id,
    max(course_id) AS highest_id
FROM codes
WHERE course_code IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
