"""DataFrame and column helpers shared by the operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.operators.layout import unique_column_name
from courtledger.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: str | Column) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def long_to_hex(number: Column) -> Column:
    """Format a 64-bit long as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(number)), 16, "0")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    tmp_col = unique_column_name(df, "fields")
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {c: tmp_df[tmp_col][c] for c in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def materialize_with_row_ids(df: DataFrame) -> tuple[DataFrame, str]:
    """Materialize ``df`` with unique row ids in read order, and return it with the row id column's name.

    Source ids can be null or duplicated, so this adds a surrogate key. Materializing keeps it stable on task retries.
    """
    id_col = unique_column_name(df, "row")
    return (
        materialize(
            df.withColumn(id_col, F.monotonically_increasing_id()), compression="zstd"
        ),
        id_col,
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array of longs, sent to Spark as a single JSON literal regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")
