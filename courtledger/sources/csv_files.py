"""A parallel reader that loads CSV files with headers as strings and isolates malformed lines.

Spark's built-in reader either splits a file and breaks quoted newlines, or reads it in one task and lets an unclosed
quote consume the following lines. This reader scans every file line by line in splits. Only the few lines with an
unclosed quote are merged with the following lines, and only if the result is a complete, well-quoted record.

Only those lines are materialized. All others are read from the source files, which must not change while the
DataFrame is in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtledger.functions import csv_lines
from courtledger.operators.joins import broadcast_if_small, equi_join, lookup_join
from courtledger.operators.layout import pin_splits, with_columns_once
from courtledger.schemas import Table
from courtledger.sources.workspace import materialize

# Quotes are escaped by doubling, so backslashes are literal. Whitespace is preserved.
DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
RECORD_FAULT = "record_fault"
FAULTY_RECORD = "faulty_record"
_SPLIT_KEY = ["file_path", "file_block_start"]
_SPAN_COLUMNS = ["file_path", "line_no", "first", "last"]


def scan_csv(
    spark: SparkSession, path: str, table: Table, max_record_lines: int = 1000
) -> DataFrame:
    """Read a CSV file or directory, mapping fields to the table's columns by position and ignoring header names.

    Empty and missing trailing fields are null. ``line_no`` is numbered across all files in path order.
    A malformed record has its raw text in ``faulty_record`` and the reason in ``record_fault``:
    ``'too_many_fields'``, or ``'bad_quotes'`` if a quote is not closed within ``max_record_lines`` lines
    to form a record with all the table's fields. Subsequent lines are parsed normally.
    """
    record, fields = F.col("record"), F.col("fields")
    records = _scan_records(spark, path, len(table.fields), max_record_lines).filter(
        "line_no > 1"
    )
    parsed = with_columns_once(
        records, fields=F.when(F.col("well_quoted"), csv_lines.split_fields(record))
    )
    error = F.when(fields.isNull(), "bad_quotes").when(
        F.array_size(fields) > len(table.fields), "too_many_fields"
    )
    return parsed.select(
        *(
            F.expr(f"nullif(get(fields, {index}), '') AS {name}")
            for index, name in enumerate(table.columns)
        ),
        F.col("position").alias("line_no"),
        error.alias(RECORD_FAULT),
        F.when(error.isNotNull(), record).alias(FAULTY_RECORD),
    )


def scan_key_list(
    spark: SparkSession, path: str, column: str, max_record_lines: int = 1000
) -> DataFrame:
    """Read one id column, matching its header name case-insensitively. Duplicates are preserved.

    Only an unquoted empty field is null; ``""`` is an empty string. Raises ``ValueError`` if a header lacks the
    column or a line has invalid quoting, because silently dropping an id would delete that player's box scores.
    """
    records = _scan_records(spark, path, 1, max_record_lines)
    names = csv_lines.split_fields(F.lower("record"))
    headers = records.filter("line_no = 1").select(
        "file_path", F.array_position(names, column.lower()).alias("place")
    )
    indexed = lookup_join(records, broadcast_if_small(headers), ["file_path"]).fillna(
        0, "place"
    )
    if (
        invalid_row := indexed.filter("place = 0 OR NOT well_quoted")
        .orderBy("position")
        .first()
    ):
        reason = f"no column {column!r}" if invalid_row.well_quoted else "bad quotes"
        raise ValueError(
            f"{invalid_row.file_path}, line {invalid_row.line_no}: {reason}"
        )
    raw_field = F.get(
        csv_lines.split_raw_fields(F.col("record")), F.col("place").cast("int") - 1
    )
    ids = with_columns_once(
        indexed.filter("line_no > 1"), written=F.nullif(raw_field, F.lit(""))
    )
    return ids.select(csv_lines.unquote(F.col("written")).alias(column))


def text_lines(raw_lines: DataFrame) -> DataFrame:
    """Extract ``line_text``, the line ``ending``, and file and split metadata from an LF-delimited text scan."""
    value = F.col("value")
    ends_with_cr = F.col("value").endswith("\r")
    return raw_lines.select(
        *(f"_metadata.{name}" for name in _SPLIT_KEY),
        F.when(ends_with_cr, F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line_text"),
        F.when(ends_with_cr, "\r\n").otherwise("\n").alias("ending"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` and a global ``position`` to the output of :func:`text_lines`, in scan order.

    The windows process only one row per split, so large files stay distributed across tasks.
    """
    indexed = lines.withColumn("row", F.monotonically_increasing_id())
    return _apply_split_offsets(indexed, _compute_split_offsets(indexed, F.count("*")))


def _compute_split_offsets(rows: DataFrame, line_count: Column) -> DataFrame:
    """Compute the per-split offsets that convert a line's ``row`` id to its ``line_no`` and ``position``."""
    splits = rows.groupBy(*_SPLIT_KEY).agg(
        line_count.alias("lines"), F.max("row").alias("last_row")
    )
    windows = {
        "line_no": Window.partitionBy("file_path").orderBy(*_SPLIT_KEY),
        "position": Window.orderBy(*_SPLIT_KEY),
    }
    offsets = (
        (F.sum("lines").over(window) - F.col("last_row")).alias(name)
        for name, window in windows.items()
    )
    return splits.select(*_SPLIT_KEY, *offsets)


def _apply_split_offsets(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    line_numbers = {
        name: F.col(name) + F.col("row") for name in ("line_no", "position")
    }
    return (
        lookup_join(rows, offsets, _SPLIT_KEY)
        .withColumns(line_numbers)
        .drop("row", "file_block_start")
    )


def _scan_records(
    spark: SparkSession, path: str, min_fields: int, max_lines: int
) -> DataFrame:
    """Read each non-empty ``record``, including headers, with its start position and a ``well_quoted`` flag."""
    scanned = text_lines(spark.read.text(path, lineSep="\n"))
    line = F.col("line_text")
    indexed = pin_splits(scanned.withColumn("row", F.monotonically_increasing_id()))
    markers = materialize(_aggregate_quote_markers(indexed), "zstd")
    offsets = F.broadcast(
        materialize(_compute_split_offsets(markers, F.sum("lines")), "zstd")
    )
    lines = _apply_split_offsets(indexed, offsets)

    cr_positions = _apply_split_offsets(
        markers.withColumn("row", F.col("first_return")), offsets
    )
    path_if_cr_in_header = F.when(F.col("line_no") == 1, F.col("file_path"))
    has_unclosed_quotes, bare_cr_path = cr_positions.agg(
        F.bool_or("opens"), F.min(path_if_cr_in_header)
    ).first()
    if bare_cr_path:
        raise ValueError(
            f"{bare_cr_path} ends its lines with bare carriage returns; use line feeds"
        )
    records = lines.select("file_path", "line_no", "position", line.alias("record"))
    records = records.withColumn(
        "well_quoted", csv_lines.is_well_quoted(F.col("record"))
    )
    if has_unclosed_quotes:
        spans = materialize(
            _find_multiline_spans(
                lines,
                _apply_split_offsets(markers.filter("opens OR closes"), offsets),
                max_lines,
            ),
            "zstd",
        )
        multiline = materialize(
            _drop_overlapping_records(_assemble_multiline_records(spans, min_fields)),
            "zstd",
        )
        consumed = spans.join(
            multiline.select(F.col("position").alias("first")), "first", "left_semi"
        ).select("position")
        single_line = equi_join(
            records, broadcast_if_small(consumed), ["position"], "left_anti"
        )
        records = single_line.unionByName(
            multiline.drop("last").withColumn("well_quoted", F.lit(True))
        )
    return records.filter(F.col("record") != "")


def _aggregate_quote_markers(lines: DataFrame) -> DataFrame:
    """Aggregate each split into one row per line that ``opens`` or ``closes`` a quote, plus one for all other lines.

    Each group has a ``lines`` count, its last ``row`` id, and ``first_return``, the id of its first line that
    contains a carriage return.
    """
    line, row_id = F.col("line_text"), F.col("row")
    opens_quote = ~csv_lines.is_well_quoted(line) & csv_lines.has_unclosed_quote(line)
    flagged = with_columns_once(
        lines, opens=opens_quote, closes=csv_lines.closes_quoted_field(line)
    )
    groups = flagged.groupBy(
        *_SPLIT_KEY,
        "opens",
        "closes",
        F.when(F.expr("opens OR closes"), row_id).alias("alone"),
    )
    first_cr_row = F.min(F.when(line.contains("\r"), row_id)).alias("first_return")
    return groups.agg(
        F.count("*").alias("lines"), F.max(row_id).alias("row"), first_cr_row
    ).drop("alone")


def _find_multiline_spans(
    lines: DataFrame, markers: DataFrame, max_lines: int
) -> DataFrame:
    """Return the lines from each opening quote (``first``) through the next closing quote (``last``)."""
    position = F.col("position")
    # Replicate each marker into the previous bucket, so no window partition covers more than two buckets of lines.
    bucket = F.floor(position / max_lines)
    markers = markers.withColumn("stretch", F.explode(F.array(bucket, bucket - 1)))
    desc_window = Window.partitionBy("file_path", "stretch").orderBy(position.desc())
    span_end = F.min(F.when(F.col("closes"), position)).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = markers.withColumn("last", span_end).filter(
        F.expr("opens AND line_no > 1") & (F.col("stretch") == bucket)
    )
    spans = spans.filter(F.col("last") - position < max_lines).withColumnRenamed(
        "position", "first"
    )
    span_positions = materialize(spans.select(*_SPAN_COLUMNS)).select(
        "*", F.explode(F.sequence("first", "last")).alias("position")
    )
    return lines.select("position", "line_text", "ending").join(
        broadcast_if_small(span_positions), "position"
    )


def _assemble_multiline_records(spans: DataFrame, min_fields: int) -> DataFrame:
    """Concatenate the lines from :func:`_find_multiline_spans` into records and keep the valid ones."""
    text = F.concat(
        "line_text",
        F.when(F.col("position") < F.col("last"), F.col("ending")).otherwise(""),
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("position", text.alias("text")))
    )["text"]
    records = spans.groupBy(*_SPAN_COLUMNS).agg(
        F.array_join(sorted_lines, "").alias("record")
    )
    record = F.col("record")
    is_valid = csv_lines.is_well_quoted(record) & (
        F.array_size(csv_lines.split_raw_fields(record)) >= min_fields
    )
    return records.filter(is_valid).withColumnRenamed("first", "position")


def _drop_overlapping_records(records: DataFrame) -> DataFrame:
    """Drop records that start inside an earlier record, as a sequential parser would.

    Overlaps occur when a field ends in a newline: the next line can both close one record and open another.
    """
    file_window = Window.partitionBy("file_path").orderBy("position")
    max_prior_end = F.max("last").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = records.withColumn(
        "apart", ~(F.col("position") <= max_prior_end).eqNullSafe(True)
    )
    overlapping = flagged.withColumn(
        "cluster", F.count_if("apart").over(file_window)
    ).groupBy("file_path", "cluster")

    def append_if_disjoint(acc: Column, record: Column) -> Column:
        overlaps_previous = (
            record["position"] <= F.try_element_at(acc, F.lit(-1))["last"]
        )
        return F.when(overlaps_previous, acc).otherwise(F.concat(acc, F.array(record)))

    other_columns = (name for name in records.columns if name != "position")
    clusters = overlapping.agg(
        F.sort_array(F.collect_list(F.struct("position", *other_columns))).alias(
            "records"
        )
    )
    return clusters.select(
        F.inline(F.aggregate("records", F.slice("records", 1, 0), append_if_disjoint))
    )
