"""Text to typed values. The corrupted values here are made up for the tests."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest

from termstar.functions import calendar, cleaning
from termstar.quality.profiles import profile_amounts, replace_missing_markers
from tests.support import create_df, collect_rows, settings

DATES = {
    "2021-03-09": date(2021, 3, 9),
    "2021-3-9": date(2021, 3, 9),
    "2020-02-29": date(2020, 2, 29),
    "1677-09-22": date(1677, 9, 22),
    "2262-04-11": date(2262, 4, 11),
    "1677-09-21": None,
    "2262-04-12": None,
    "0000-01-01": None,
    "2021-02-29": None,
    "2021-13-01": None,
    "2021": None,
    "20210309": None,
    "09/03/2021": None,
    " 2021-03-09": None,
    "2021-03-09\n": None,
    "2021-03-09 10:30:00": None,
    "2021-03-09T": None,
    "+2021-03-09": None,
    "٢٠٢١-03-09": None,
    "NaN": None,
    None: None,
}

AMOUNTS = {
    "1500.00": ("1500.00", "exact"),
    " -12 ": ("-12.00", "exact"),
    ".5": ("0.50", "exact"),
    "75.": ("75.00", "exact"),
    "1.2E+3": ("1200.00", "exact"),
    "1.230000": ("1.23", "exact"),
    "0e999999999999": ("0.00", "exact"),
    "0" * 60 + "7": ("7.00", "exact"),
    "12.345": ("12.35", "rounded"),
    "-0.005": ("-0.01", "rounded"),
    "0.004" + "9" * 60: ("0.00", "rounded"),
    "1e-999999999": ("0.00", "rounded"),
    "9999999999.994": ("9999999999.99", "rounded"),
    "9999999999.995": (None, "overflow"),
    "-1e10": (None, "overflow"),
    "1e999999999999": (None, "overflow"),
    "9" * 60: (None, "overflow"),
    "1,000": (None, "unreadable"),
    "$5": (None, "unreadable"),
    "\t5": (None, "unreadable"),
    "5\n": (None, "unreadable"),
    "5d": (None, "unreadable"),
    ".": (None, "unreadable"),
    "1e": (None, "unreadable"),
    "Infinity": (None, "unreadable"),
    " ": (None, "unreadable"),
    "NaN": (None, "missing"),
    "": (None, "missing"),
    None: (None, "missing"),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def convert_texts(spark, texts, converter, *args):
    df = create_df(spark, "text", [(text,) for text in texts])
    return dict(collect_rows(df.select("text", converter("text", *args))))


def parse_amount_outcomes(spark, texts):
    payments_df = create_df(spark, "payment_id amount", list(enumerate(texts)))
    rows = collect_rows(
        profile_amounts(payments_df), "raw_amount", "string(amount)", "outcome"
    )
    return {text: (amount, outcome) for text, amount, outcome in rows}


def test_parses_dates(session):
    assert convert_texts(session, DATES, cleaning.to_date) == DATES


def test_parses_amounts(session):
    assert parse_amount_outcomes(session, AMOUNTS) == AMOUNTS


def test_amounts_match_exact_decimal_arithmetic(spark):
    rng = Random(5)

    def random_digits(max_length):
        return "".join(rng.choices("004599", k=rng.randint(1, max_length)))

    def compute_expected(text):
        with localcontext(prec=80):
            rounded = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(rounded) >= 10**10:
                return None, "overflow"
            return str(rounded + 0), "exact" if rounded == Decimal(text) else "rounded"

    exponents = ["", "", "e2", "E-3", "e+9", "e-12"]
    texts = [
        f"{rng.choice('+-')}{random_digits(12)}.{random_digits(6)}{rng.choice(exponents)}"
        for _ in range(3_000)
    ]
    assert parse_amount_outcomes(spark, texts) == {
        text: compute_expected(text) for text in texts
    }


def test_parses_integers(session):
    cases = {
        "7": 7,
        "+007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.0": None,
    }
    cases |= {" 7": None, "7\n": None, "٧": None, "": None}
    assert convert_texts(session, cases, cleaning.to_integer, "int") == cases


def test_trims_only_excess_trailing_spaces(session):
    cases = {
        "ab ": "ab ",
        "ab     ": "ab ",
        "     ": "   ",
        "abcd ": "abcd ",
        "abc\t": "abc\t",
        "é\U0001d504é  ": "é\U0001d504é",
        "N/A": None,
    }
    assert convert_texts(session, cases, cleaning.to_text, 3) == cases


def test_missing_markers_require_exact_match(spark):
    near_matches = ["Null", "none", " NA", "NA ", " "]
    df = create_df(
        spark,
        "number text",
        list(enumerate([*cleaning.MISSING_MARKERS, *near_matches])),
    )
    assert collect_rows(replace_missing_markers(df)) == list(
        enumerate([None] * 19 + near_matches)
    )


def test_date_attributes(spark):
    day = date(2022, 9, 30)
    df = create_df(spark, "seen", [(day,)]).select(calendar.date_attributes("seen"))
    assert collect_rows(df) == [(20220930, day, 30, 9, 2022, "Sep", 3)]


def test_semester_index_requires_valid_label(spark):
    cases = {
        "2021S2": 4043,
        "2022S1": 4044,
        "2022s1": None,
        "2022S3": None,
        "2022S1\n": None,
    }
    assert convert_texts(spark, cases, calendar.semester_index) == cases
    assert calendar.index_of_semester("2021S2") == 4043
    with pytest.raises(ValueError, match="2021S2"):
        calendar.index_of_semester("spring")


def test_custom_date_formats_require_full_match(spark):
    expected_date = date(2021, 10, 2)
    valid = ["02/10/2021", "20211002", "2021-10-02 23:59:59", "2021-10-2"]
    invalid = [
        "2/10/2021",
        "30/02/2021",
        "16770921",
        "20211002 ",
        "2021-10-02 24:00:00",
        None,
    ]
    df = create_df(
        spark, "text", [(text,) for text in [*valid, "10/13/2021", *invalid]]
    )
    formats = ["DD/MM/YYYY", "YYYYMMDD", "YYYY-MM-DD hh:mm:ss", "MM/DD/YYYY"]
    parsed_dates = [
        day for (day,) in collect_rows(df.select(cleaning.to_date("text", formats)))
    ]
    assert parsed_dates == [expected_date] * 4 + [date(2021, 10, 13)] + [None] * 6


@pytest.mark.parametrize(
    "name", ["", "DD/MM/YY", "DD'MM'YYYY", "DD/MM/YYYY/DD", "%d/%m/%Y"]
)
def test_rejects_unknown_date_format(spark, name):
    with pytest.raises(ValueError, match="not a date format"):
        cleaning.to_date("text", [name])
