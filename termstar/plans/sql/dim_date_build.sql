SELECT * FROM date_members
