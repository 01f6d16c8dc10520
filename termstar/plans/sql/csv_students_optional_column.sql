-- Unlike in the cleaned tables, no text is cut to a limit.
SELECT source.* REPLACE (
    a.text AS first_name,
    b.text AS last_name,
    c.day AS date_of_birth,
    d.text AS gender,
    e.text AS country
)
FROM students_csv AS source
LEFT JOIN readings_csv AS a ON a.raw = first_name
LEFT JOIN readings_csv AS b ON b.raw = last_name
LEFT JOIN readings_csv AS c ON c.raw = date_of_birth
LEFT JOIN readings_csv AS d ON d.raw = gender
LEFT JOIN readings_csv AS e ON e.raw = country
