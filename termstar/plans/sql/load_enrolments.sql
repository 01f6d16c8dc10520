SELECT * FROM accepted_enrolments
