WITH versions AS (
    SELECT *, DATE '2023-12-31' AS valid_from FROM student_members
    UNION ALL
    SELECT *, DATE '2024-06-30' FROM (FROM student_members_next EXCEPT FROM student_members)
)
SELECT
    student_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY student_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current,
    full_name,
    gender,
    country
FROM versions
