SELECT * FROM accepted_students
