WITH RECURSIVE taken AS (SELECT DISTINCT student_id, course_id FROM accepted_enrolments),
population AS (SELECT count(DISTINCT student_id) AS n FROM taken),
-- Each frequent set once for each of its students, grown by one higher course at a time.
holders AS (
    SELECT student_id, [course_id] AS bundle FROM taken
    UNION ALL
    SELECT student_id, list_append(bundle, course_id) AS grown
    FROM holders
    JOIN taken USING (student_id)
    WHERE course_id > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY grown)
        >= (SELECT greatest(5, ceil(n / 200)) FROM population)
)
SELECT
    array_to_string(bundle, ',') AS course_ids,
    len(bundle)::INTEGER AS bundle_size,
    count(*) AS students,
    count(*) / (SELECT n FROM population) AS support
FROM holders
WHERE len(bundle) > 1
GROUP BY bundle
