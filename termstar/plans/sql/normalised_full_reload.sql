WITH ids(table_name, old_id, new_id, differs) AS (
    SELECT 'students', a.student_id, b.student_id, a IS DISTINCT FROM b
    FROM accepted_students AS a FULL JOIN accepted_students_next AS b USING (student_id)
    UNION ALL
    SELECT 'courses', a.course_id, b.course_id, a IS DISTINCT FROM b
    FROM accepted_courses AS a FULL JOIN accepted_courses_next AS b USING (course_id)
    UNION ALL
    SELECT 'enrolments', a.enrolment_id, b.enrolment_id, a IS DISTINCT FROM b
    FROM accepted_enrolments AS a FULL JOIN accepted_enrolments_next AS b USING (enrolment_id)
    UNION ALL
    SELECT 'payments', a.payment_id, b.payment_id, a IS DISTINCT FROM b
    FROM accepted_payments AS a FULL JOIN accepted_payments_next AS b USING (payment_id)
    UNION ALL
    SELECT unnest(['students', 'courses', 'enrolments', 'payments']), NULL, NULL, false
)
SELECT
    table_name,
    count(old_id) AS rows_before,
    count(new_id) AS rows_after,
    count(new_id) FILTER (old_id IS NULL) AS ids_added,
    count(old_id) FILTER (new_id IS NULL) AS ids_removed,
    count(*) FILTER (old_id = new_id AND differs) AS ids_changed
FROM ids
GROUP BY table_name
