"""URL filtering with allow and block rules, implemented as a sort-merge range join.

Reversing the labels of ``www.example.com`` gives ``com.example.www.``, so a host and all its subdomains share a key
prefix and form a contiguous interval in sort order. The same holds for paths under a rule's path. Neither the rules
nor the pages are broadcast or collected, so both inputs can be arbitrarily large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.llm.frames import lower_ascii, sanitize_text
from courtledger.llm.key_ranges import KeyRanges, sort_key, compute_key_ranges
from courtledger.operators.joins import lookup_join, union_all
from courtledger.operators.layout import unique_column_name
from courtledger.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# For equal keys, an interval's open event sorts before the points it contains.
_OPEN, _POINT, _CLOSE = -1, 0, 1


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path, or null) and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its
    path is a prefix of the page's path. The longest rule takes precedence, with ties broken by the longer host.
    Unmatched pages get ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased. The path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate pages get the same
    verdict. Rules with no host, or a verdict other than allow or block, are ignored. A null rule path matches every
    path, and a rule listed with both verdicts resolves to block.
    """
    clean_url = sanitize_text(url)
    parsed = pages.withColumns(
        {
            "host": lower_ascii(F.regexp_extract(clean_url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(clean_url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    rule_col = unique_column_name(parsed, "rule")
    matches = _match_rules(
        parsed.select("host", "path").distinct(), materialize(_normalize_rules(rules))
    )
    joined = lookup_join(
        parsed, matches.withColumnRenamed("rule", rule_col), ["host", "path"]
    )
    rule = F.col(rule_col)
    return joined.withColumns(
        {
            "rule": F.concat(rule["host"], rule["path"]),
            "verdict": F.coalesce(rule["verdict"], F.lit(default)),
        }
    ).drop(rule_col)


def reversed_host(host: Column) -> Column:
    """Return a host's canonical key: its labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each ``point`` to every ``prefix`` whose string ``key`` is a prefix of its own. Prefix keys must be unique.

    Each prefix defines an interval covering all strings that start with its key. These intervals nest, so a sweep
    line over the sorted events can track them as a stack: a running sum gives the depth, and level ``n`` holds the
    interval last opened at that depth. Events are range-partitioned evenly, and each range reopens the intervals
    that extend into it, so all ranges can be processed in parallel.
    """
    key = F.col("key").cast("binary").alias("key")
    # Salt the points so that a hot key can be split across ranges.
    point_events = points.select(
        key, F.lit(_POINT).alias("event"), F.xxhash64("point").alias("salt"), "point"
    )
    events = materialize(
        union_all(
            [point_events, prefixes.select(key, F.lit(_OPEN).alias("event"), "prefix")]
        )
    )
    ranges = compute_key_ranges(events, sort_key("key", "event", "salt"), F.lit(1))
    partitioned = events.withColumn(
        "range", ranges.index(sort_key("key", "event", "salt"))
    ).drop("salt")
    boundaries = _build_interval_boundaries(
        partitioned.filter(F.col("event") == _OPEN), ranges
    )

    window = (
        Window.partitionBy("range")
        .orderBy("key", "event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum(-F.col("event")).over(window)
    max_depth = (
        boundaries.select(depth.alias("height")).agg(F.max("height")).first()[0] or 1
    )
    with_depth = union_all(
        [boundaries, partitioned.filter(F.col("event") == _POINT)]
    ).withColumn("height", depth)
    open_prefix = F.when(F.col("event") == _OPEN, F.col("prefix"))
    levels = (
        F.last(F.when(F.col("height") == n + 1, open_prefix), ignorenulls=True).over(
            window
        )
        for n in range(max_depth)
    )
    stacks = with_depth.withColumn(
        "stack", F.slice(F.array(*levels), 1, F.col("height").cast("int"))
    )
    return stacks.filter(F.col("event") == _POINT).select(
        "point", F.explode("stack").alias("prefix")
    )


def _build_interval_boundaries(open_events: DataFrame, ranges: KeyRanges) -> DataFrame:
    """Emit an open event in every range an interval overlaps, and a close event in the last one."""
    # 0xFF never occurs in UTF-8, so this bound sorts after every string that starts with the key.
    end_key = F.concat("key", F.lit(b"\xff"))
    last_range = ranges.index(
        sort_key(end_key, F.lit(_CLOSE), F.lit(None).cast("long"))
    )
    range_open_events = open_events.withColumn(
        "range", F.explode(F.sequence("range", last_range))
    )
    close_events = open_events.select(
        last_range.alias("range"), end_key.alias("key"), F.lit(_CLOSE).alias("event")
    )
    return union_all([range_open_events, close_events])


def _normalize_rules(rules: DataFrame) -> DataFrame:
    cleaned = rules.withColumns(
        {
            "host": lower_ascii(sanitize_text("host")),
            "path": sanitize_text("path"),
            "verdict": F.lower("verdict"),
        }
    )
    valid_rules = cleaned.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    has_block = F.bool_or(F.col("verdict") == BLOCK)
    return valid_rules.groupBy("host", "path").agg(
        F.when(has_block, BLOCK).otherwise(ALLOW).alias("verdict")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each URL's best matching rule with two prefix joins: first on host, then on path within each host."""
    host_key = reversed_host(F.col("host")).alias("key")
    host_matches = prefix_join(
        urls.select(host_key, F.struct("host", "path").alias("point")),
        rules.select(host_key, F.col("host").alias("prefix")).distinct(),
    )
    path_matches = prefix_join(
        host_matches.select(_path_key(F.col("prefix"), F.col("point.path")), "point"),
        rules.select(
            _path_key(F.col("host"), F.col("path")),
            F.struct("host", "path", "verdict").alias("prefix"),
        ),
    )
    precedence = F.struct(
        F.length("prefix.host") + F.length("prefix.path"), F.length("prefix.host")
    )
    return path_matches.groupBy("point.host", "point.path").agg(
        F.max_by("prefix", precedence).alias("rule")
    )


def _path_key(host: Column, path: Column) -> Column:
    return F.concat(reversed_host(host), F.lit("#"), path).alias("key")
