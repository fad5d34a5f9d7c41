"""Small test inputs. All texts and URLs are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtledger.sql_checks import build_standalone_sql

SYLLABLES = "an er in on the re ing st ed or ti ly ou en ha".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words, so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two WORDS\n",
    "it's   they'll\n\n\n  I'M 12345 3.14 <|endoftext|> \x00 \x1c\x1f x",
    "no\u00a0break\u00a0 \u2003\n wide\u3000 \x85 \u2028\u2028 gaps\u00a0",
    "İÉ ǅ e\u0301 日本語のテキスト 🙂🙂 привет мир \ufffd",
    "a " * 300,
    "same line\nsame line\n \n \nsame line \nother\r\nother\r",
    "ab" * 3000 + " " + "x" * 700,
    generate_text(1, 40_000),
    generate_text(1, 40_000),
]
EDGE_CASE_URLS = [
    None,
    "",
    "www.example.com/en/1",
    "://",
    "HTTP://WWW.Example.COM/en/x?y=/es/#z",
    "http://WWW.example.com/EN/",
    "http://example.com",
    "http://example.com?q=/en/",
    "http://notexample.com/en/",
    "http://a.b.www.example.com/en/",
    "http://example.com:8080/en/",
    "http://É.net/es/\nnext",
    "http://net/fr/#/es/",
    "x?://example.com/en/://other.net/es/",
]


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return (
        df.select("doc_id", df[column].alias("value"))
        .toArrow()
        .sort_by("doc_id")["value"]
        .to_pylist()
    )


def stated(corpus_folder: str, query_name: str) -> pa.Table:
    """Run the library's SQL query ``query_name`` against a corpus in DuckDB."""
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{corpus_folder}/{view}.parquet'"
            )
        return connection.sql(build_standalone_sql(query_name)).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("Python", "InArrow", "InPandas"))
