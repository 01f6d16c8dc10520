"""Generate extracts of a few thousand rows with dirty values and heavily skewed keys.

All personal data and corrupted values are synthetic.
"""

from __future__ import annotations

import csv
import io
from datetime import date, timedelta
from random import Random

from tests.support import RAW_SCHEMAS, Tables

HOT_STUDENT, HOT_COURSE = 2**40, 1

EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    "null",
    "Null",
    " ",
    "x" * 300,
    "pad" + " " * 300,
    "a\tb",
    'O"Neil,',
]
EDGE_CASE_DATES = [
    None,
    "nan",
    "2022-2-3",
    "2022-02-30",
    " 2022-02-03",
    "03/02/2022",
    "2099-12-31",
]
EDGE_CASE_AMOUNTS = [
    None,
    "N/A",
    "0",
    "-75.",
    "12.345",
    " 1.2E+2 ",
    "1,000",
    "9999999999.995",
    "-.005",
]

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
NAMES = ["Ada", "ada ", "Zoë", "Zoe\u0308", "\uff21", "\U0001d504"]
SEMESTERS = [f"{year}S{half}" for year in (2021, 2022, 2023) for half in (1, 2)] + [
    "2022s1"
]
STATUSES = ["COMPLETED", "COMPLETED", "FAILED", "WITHDRAWN", "ACTIVE", "completed "]


def generate_edge_case_tables() -> Tables:
    """Generate three extracts and a CSV delivery, with IDs duplicated within and across them."""
    rng = Random(11)
    first_extract = _generate_extract(rng)
    next_extract = _generate_extract(rng)
    csv_extract = _generate_extract(rng)
    for name, rows in first_extract.items():
        next_extract[name] += rng.sample(rows, len(rows) // 2)
    _add_hot_keys(rng, first_extract)
    next_tables = {f"{name}_next": rows for name, rows in next_extract.items()}
    lines = _generate_csv_lines(rng, csv_extract)
    delta_tables = {
        f"{name}_delta": rows[::4] for name, rows in _generate_extract(rng).items()
    }
    return {**first_extract, **next_tables, **delta_tables, "csv_lines": lines}


def _generate_extract(rng: Random) -> dict[str, list[tuple]]:
    def maybe_corrupt(value: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    def make_text(*choices: str) -> object:
        return maybe_corrupt(rng.choice(choices), EDGE_CASE_TEXTS)

    def make_id(upper_bound: int) -> object:
        return maybe_corrupt(
            rng.randrange(-2, upper_bound), [None, 2**63 - 1, -(2**63)]
        )

    def make_date(span_days: int = 700) -> object:
        return maybe_corrupt(_random_date(rng, span_days), EDGE_CASE_DATES)

    def make_student() -> tuple:
        return (
            make_id(60),
            make_text(*NAMES),
            make_text(*NAMES),
            make_date(3),
            make_text("F", "M", "f"),
            make_text("NO", "PE"),
        )

    def make_course() -> tuple:
        code = make_text(*(f"C{n}" for n in range(40)))
        credit_points = rng.choice([None, -1, 6, 2**31 - 1])
        return (
            make_id(10),
            code,
            make_text("Maps", "Knots"),
            make_text("Sea", "Land"),
            credit_points,
            make_text("I", "II"),
        )

    def make_enrolment() -> tuple:
        return (
            make_id(900),
            make_id(62),
            make_id(11),
            make_date(),
            make_text(*SEMESTERS),
            make_text(*STATUSES),
        )

    def make_payment() -> tuple:
        amount = maybe_corrupt(rng.choice(["100.00", "50.00"]), EDGE_CASE_AMOUNTS)
        return (
            make_id(1_500),
            make_id(62),
            make_id(11),
            make_date(),
            amount,
            make_text("CARD", "CASH", "card"),
        )

    return {
        "students": [make_student() for _ in range(150)],
        "courses": [make_course() for _ in range(30)],
        "enrolments": [make_enrolment() for _ in range(700)],
        "payments": [make_payment() for _ in range(1_200)],
    }


def _add_hot_keys(rng: Random, extract: dict[str, list[tuple]]) -> None:
    """Add skew: thousands of payments for one account and thousands of rows for one enrolment ID."""
    account_key = (HOT_STUDENT, HOT_COURSE)
    extract["students"].append((HOT_STUDENT, "Block", "Booking", None, None, "NO"))
    extract["courses"].append((HOT_COURSE, "!", "Induction", "Sea", 1, "I"))
    enrolment_keys = [
        (enrolment_id, *account_key) for enrolment_id in range(10_000, 10_012)
    ]
    for ids in [*enrolment_keys, *[(10_012, HOT_STUDENT, HOT_COURSE + 1)] * 2_500]:
        semester = rng.choice(SEMESTERS)
        status = rng.choice(STATUSES)
        extract["enrolments"].append((*ids, _random_date(rng, 900), semester, status))
    for payment_id in range(10_000, 18_000):
        amount = f"{rng.randrange(-20, 200)}.50"
        extract["payments"].append(
            (payment_id, *account_key, _random_date(rng, 600), amount, "CARD")
        )
    extract["payments"] += extract["payments"][:200]
    for rows in extract.values():
        rng.shuffle(rows)


def _generate_csv_lines(rng: Random, extract: Tables) -> list[tuple]:
    files = {
        "notes/readme.txt": ["not,a,table"],
        "payments/blank.csv": ["", "  "],
        "enrolments/only header.csv": ["enrolment_id,status"],
        "enrolments/broken+header%.csv": ['enrolment_id,"status', "1,ACTIVE"],
    }
    for name, rows in extract.items():
        columns = RAW_SCHEMAS[name].names
        records = [dict(zip(columns, row)) for row in rows]
        shuffled_columns = [
            column for column in rng.sample(columns, 6) if column != "date_of_birth"
        ]
        plain_lines = _as_csv(columns, records[::2], csv.QUOTE_MINIMAL)
        malformed_lines = [
            plain_lines[0],
            plain_lines[1] + ",extra",
            plain_lines[2][:5],
            'a"b,c',
            '"a"b',
            "   ",
            "+7,x",
        ]
        files[f"{name}/plain.csv"] = [
            "",
            "\ufeff" + plain_lines[0],
            *plain_lines[1:],
            *malformed_lines,
        ]
        files[f"{name}/quoted.csv"] = _as_csv(
            ["note", *shuffled_columns], records[1::2], csv.QUOTE_ALL
        )
    lines = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines, start=1)
    ]
    rng.shuffle(lines)
    return lines


def _as_csv(header: list[str], records: list[dict], quoting: int) -> list[str]:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore", quoting=quoting)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().splitlines()


def _random_date(rng: Random, span_days: int) -> str:
    return (date(2021, 12, 1) + timedelta(rng.randrange(span_days))).isoformat()
