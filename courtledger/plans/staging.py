"""Stage raw game and box-score rows as all-string tables with a single sentinel for missing values."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.text import exceeds_widths, staged_column
from courtledger.operators.cleaning import REASON, fill_sentinel
from courtledger.schemas import Table
from courtledger.sources.csv_files import FAULTY_RECORD, RECORD_FAULT


@cache
def is_too_long(table: Table) -> Column:
    """Return a predicate that is true when any value in a row exceeds its declared width."""
    return exceeds_widths(table.widths)


def staging_rejection_reason(raw_df: DataFrame, table: Table) -> Column:
    """Return a raw row's rejection reason: its CSV parse error if any, else ``'too_long'``, or null if valid."""
    too_long = F.when(is_too_long(table), "too_long")
    return (
        F.coalesce(RECORD_FAULT, too_long)
        if RECORD_FAULT in raw_df.columns
        else too_long
    )


def stage(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return the valid rows with the table's string columns staged. Duplicates and other data columns are kept."""
    valid_df = raw_df.filter(staging_rejection_reason(raw_df, table).isNull()).drop(
        "line_no", RECORD_FAULT, FAULTY_RECORD
    )
    return fill_sentinel(valid_df, list(table.widths))


def validate_and_stage(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return all rows, staging the valid ones. Invalid rows keep their original values and get a ``reason``."""
    is_valid = F.col(REASON).isNull()
    return raw_df.withColumn(
        REASON, staging_rejection_reason(raw_df, table)
    ).withColumns(
        {
            name: F.when(is_valid, staged_column(name)).otherwise(F.col(name))
            for name in table.widths
        }
    )
