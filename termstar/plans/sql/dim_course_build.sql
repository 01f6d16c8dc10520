-- All columns but the surrogate key, whose values are open.
SELECT * FROM accepted_courses
