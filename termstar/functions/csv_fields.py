"""Split one line of strict RFC 4180 CSV.

Spark's CSV reader silently repairs malformed quoting and applies one column order to all files, so
input files are parsed with these expressions instead. All regex quantifiers that repeat are
possessive, which keeps matching linear and avoids stack overflows on long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_UNFINISHED_LINE = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_NEXT_FIELD = rf'\G"?((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes; null if the quoting is malformed."""
    parsed_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), parsed_fields
    )


def is_well_formed(line: Column) -> Column:
    """Check whether every field in the line is unquoted or correctly quoted."""
    return line.rlike(_WELL_FORMED_LINE)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether an otherwise well-formed line ends in an unterminated quoted field."""
    return line.rlike(_UNFINISHED_LINE)


def field_text(fields: Column, index: Column) -> Column:
    """Return the unescaped field at zero-based ``index``, or null if it is out of range."""
    return replace(get(fields, index), lit('""'), lit('"'))
