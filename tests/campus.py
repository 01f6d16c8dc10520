"""A synthetic college dataset small enough to compute expected results by hand.

In the first extract, enrolment 1 is paid in two instalments and enrolment 3 is retaken as 4, so
payment 23 matches both. The payment for enrolment 5 predates it, payment 26 has no matching
enrolment, and course WELD2 has no students.
"""

STUDENTS = [
    (7, "Ines", "Okafor", "2001-04-09", "F", "Portugal"),
    (8, "Tomas", "Lindqvist", "1999-12-31", "M", "Sweden"),
    (9, "Rin", "Adeyemi", None, None, "Portugal"),
]

COURSES = [
    (50, "GLZ1", "Glazes", "Ceramics", 5, "Basic"),
    (51, "KILN3", "Firing, advanced", "Ceramics", 10, "Advanced"),
    (52, "LOOM1", "Weaving", "Textiles", None, "Basic"),
    (53, "WELD2", "Welding", None, 5, None),
]

ENROLMENTS = [
    (1, 7, 50, "2022-03-01", "2022S1", "COMPLETED"),
    (2, 7, 51, "2022-08-15", "2022S2", "CANCELLED"),
    (3, 8, 52, "2022-03-01", "2022S1", "FAILED"),
    (4, 8, 52, "2022-08-15", "2022S2", "COMPLETED"),
    (5, 9, 50, "2022-09-02", "2022S2", "WITHDRAWN"),
]

PAYMENTS = [
    (21, 7, 50, "2022-03-01", "250.00", "CARD"),
    (22, 7, 50, "2022-04-01", "150.00", "CASH"),
    (23, 8, 52, "2022-08-20", "200.00", "CARD"),
    (24, 7, 51, "2022-08-20", "90.50", None),
    (25, 9, 50, "2022-08-20", "400.00", "CARD"),
    (26, 9, 53, "2022-12-24", "35.00", "CASH"),
]

FIRST_EXTRACT = {
    "students": STUDENTS,
    "courses": COURSES,
    "enrolments": ENROLMENTS,
    "payments": PAYMENTS,
}

# Student 7 changes country, 8 is removed and 6 is added. Enrolment 5 is corrected to an earlier date.
LATER_EXTRACT = {
    "students": [
        (6, "Maja", "Quist", "2003-02-02", "F", "Denmark"),
        (7, "Ines", "Okafor", "2001-04-09", "F", "Brazil"),
        STUDENTS[2],
    ],
    "courses": COURSES[:3],
    "enrolments": [
        (5, 9, 50, "2022-08-01", "2022S2", "COMPLETED"),
        (6, 6, 52, "2023-03-03", "2023S1", "ACTIVE"),
        (7, 7, 52, "2023-03-03", "2023S1", "ACTIVE"),
    ],
    "payments": [PAYMENTS[4], (27, 6, 52, "2023-03-04", "210.00", "CARD")],
}


def first_extract_with(**extra_rows: list[tuple]) -> dict[str, list[tuple]]:
    """Return the first extract with extra rows appended to the given tables."""
    return {
        name: [*rows, *extra_rows.get(name, [])] for name, rows in FIRST_EXTRACT.items()
    }


def generate_large_extract(num_students: int) -> dict[str, list[tuple]]:
    """Generate an extract with three annual enrolments per student and one payment for each."""
    base_rows = [
        (3 * student_id + year, student_id, 50 + year, f"202{year}-03-01")
        for student_id in range(num_students)
        for year in range(3)
    ]
    return {
        "students": [
            (student_id, *STUDENTS[0][1:]) for student_id in range(num_students)
        ],
        "courses": COURSES,
        "enrolments": [(*row, f"{row[3][:4]}S1", "ACTIVE") for row in base_rows],
        "payments": [(*row, "10.00", "CARD") for row in base_rows],
    }
