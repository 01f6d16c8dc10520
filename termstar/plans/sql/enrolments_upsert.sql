SELECT
    later.*,
    CASE
        WHEN stored.enrolment_id IS NULL THEN 'inserted'
        WHEN stored = later THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM accepted_enrolments_next AS later
LEFT JOIN accepted_enrolments AS stored USING (enrolment_id)
UNION ALL
SELECT *, 'kept' FROM accepted_enrolments ANTI JOIN accepted_enrolments_next USING (enrolment_id)
