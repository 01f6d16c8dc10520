SELECT semester, status, count(*) AS enrolments
FROM (
    FROM kept_enrolments_next
    UNION ALL FROM kept_enrolments ANTI JOIN kept_enrolments_next USING (enrolment_id)
)
GROUP BY ALL
