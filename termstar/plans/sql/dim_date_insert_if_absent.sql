SELECT *, 1 AS added_in_run FROM date_members
UNION ALL
SELECT *, 2 FROM date_members_next ANTI JOIN date_members USING (date_key)
