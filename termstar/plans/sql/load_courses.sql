SELECT * FROM accepted_courses
