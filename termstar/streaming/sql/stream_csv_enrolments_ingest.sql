SELECT * FROM cleaned_enrolments_csv
