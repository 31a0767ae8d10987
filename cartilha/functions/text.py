"""Strict parsers for raw strings. Malformed values become null instead of raising an error.

Spark's casts are too permissive for this data (they accept `1d`, `0x1p3` and `NaN` as numbers)
and too strict about padding (they fail on a non-breaking space), so each parser validates the
format before casting. All of them take a column name.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Fast path: nearly all numbers are plain decimals that can't overflow and need no trimming.
# Matching them first skips the more expensive general case.
_BARE_NUMBER_PATTERN = r"^[0-9]{1,30}+\.?+[0-9]{0,30}+\z"


def standard_code(column: str) -> Column:
    """Normalize a code, such as a state code, by trimming Unicode whitespace and uppercasing."""
    trimmed = F.regexp_replace(
        column,
        rf"^{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )
    # Avoid `upper` for ASCII: its first call on each executor takes seconds to load Unicode tables.
    ascii_upper = F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(trimmed.rlike(r"\P{ASCII}"), F.upper(trimmed)).otherwise(ascii_upper)


def is_blank(column: str) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return matches_word(column, "")


def matches_word(column: str, word: str) -> Column:
    """Check whether the string equals `word` (ASCII letters only), ignoring case and padding."""
    return F.expr(f"{column} RLIKE r'(?i){_padded_pattern(word)}'")


def read_integer(column: str) -> Column:
    """Parse a 64-bit integer with an optional sign, ignoring padding. `1.0` is rejected."""
    return F.expr(_build_cast_sql(column, _INTEGER_PATTERN, "bigint"))


def read_flag(column: str) -> Column:
    """Parse a boolean flag: true for 1, false for any other integer, null if unparseable."""
    cast_sql = _build_cast_sql(column, _INTEGER_PATTERN, "bigint")
    return F.expr(
        f"CASE {column} WHEN '1' THEN true WHEN '0' THEN false ELSE {cast_sql} = 1 END"
    )


def read_number(column: str) -> Column:
    """Parse a finite decimal number with an optional exponent, ignoring padding."""
    cast_sql = _build_cast_sql(column, _NUMBER_PATTERN, "double")
    return F.expr(f"""CASE
            WHEN {column} RLIKE r'{_BARE_NUMBER_PATTERN}' THEN try_cast({column} AS double)
            WHEN abs({cast_sql}) < double('inf') THEN {cast_sql}
        END""")


def read_time(column: str) -> Column:
    """Parse a valid local time in the exact format `yyyy-MM-ddTHH:mm:ss` as `timestamp_ntz`."""
    return F.expr(
        f"if({column} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({column} AS timestamp_ntz), NULL)"
    )


def _padded_pattern(pattern: str) -> str:
    return rf"^{_WHITESPACE_PATTERN}*+({pattern}){_WHITESPACE_PATTERN}*+\z"


def _build_cast_sql(column: str, pattern: str, data_type: str) -> str:
    return f"try_cast(regexp_extract({column}, r'{_padded_pattern(pattern)}') AS {data_type})"
