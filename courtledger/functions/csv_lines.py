"""CSV parsing expressions. Unlike ``from_csv``, they expose malformed quoting and field counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inside a quoted field, quotes are escaped by doubling. An unquoted field must not start with a quote.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'


def is_well_quoted(line: Column) -> Column:
    """Return false if a quoted field is unclosed or continues after its closing quote."""
    return ~line.contains('"') | line.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line is a valid start of a record but ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def closes_quoted_field(line: Column) -> Column:
    """Check whether the line could end a multiline record by closing a quoted field from an earlier line."""
    return line.contains('"') & line.rlike(
        rf'^{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\z'
    )


def split_raw_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into unquoted fields. Backslashes and spaces are treated literally."""
    return F.when(
        line.contains('"'), F.transform(split_raw_fields(line), unquote)
    ).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
