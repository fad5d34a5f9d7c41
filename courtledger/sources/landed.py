"""The landing area: a directory with one Parquet table per feed, named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.schemas import Table


def landed_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_landed(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one feed with its declared schema."""
    return spark.read.schema(table.ddl).parquet(landed_path(folder, table))


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in table.fields
        )
    )


def inline_table(
    spark: SparkSession, values: Sequence[Sequence[object]], table: Table
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literals inlined in the query plan, so no Python worker starts."""
    literals = F.array(*(F.struct(*(F.lit(value) for value in row)) for row in values))
    struct_fields = ", ".join(f"{field.name}: {field.type}" for field in table.fields)
    return spark.range(1, numPartitions=1).select(
        F.inline(literals.cast(f"array<struct<{struct_fields}>>"))
    )
