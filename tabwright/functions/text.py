"""String expressions: regex extraction, prefixes and CSV parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring,
    when,
)

# A field is either fully quoted with inner quotes doubled, or contains no quotes. The possessive quantifiers let the
# JVM match a field of any length without recursion.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match."""
    return when(text.rlike(pattern), regexp_extract(text, pattern, 1))


def prefix(text: Column, length: int = 1) -> Column:
    """Return the first ``length`` code points, or null if the text is null or empty."""
    return when(text != "", substring(text, 1, length))


def split_csv_fields(line: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Return null if the line is null, empty or malformed.

    ``from_csv`` is unsuitable here: it needs one schema for all rows and silently repairs bad quoting.
    """
    terminated = concat(line, lit(","))
    well_formed = (line != "") & terminated.rlike(
        rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)*+\z"
    )
    return when(
        well_formed, regexp_extract_all(terminated, lit(rf"({_CSV_FIELD_PATTERN}),"), 1)
    )


def unquote_field_sql(field: str) -> str:
    """Return SQL that unquotes and unescapes a field from :func:`split_csv_fields`."""
    return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""
