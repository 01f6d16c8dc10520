SELECT
    enrolment_id,
    CASE
        WHEN a.enrolment_id IS NULL THEN 'added'
        WHEN b.enrolment_id IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    nullif(concat_ws(
        ',',
        CASE WHEN a.student_id <> b.student_id THEN 'student_id' END,
        CASE WHEN a.course_id <> b.course_id THEN 'course_id' END,
        CASE WHEN a.enrolment_date <> b.enrolment_date THEN 'enrolment_date' END,
        CASE WHEN a.semester <> b.semester THEN 'semester' END,
        CASE WHEN a.status <> b.status THEN 'status' END
    ), '') AS changed_columns,
    a.status AS old_status,
    b.status AS new_status
FROM accepted_enrolments AS a
FULL JOIN accepted_enrolments_next AS b USING (enrolment_id)
WHERE change = 'added'
    OR changed_columns IS NOT NULL
    OR (change = 'removed' AND a.semester IN (SELECT semester FROM accepted_enrolments_next))
