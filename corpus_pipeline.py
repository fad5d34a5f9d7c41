"""From a raw corpus to packed training sequences: filter, deduplicate, tokenise and pack.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except the last
preserves its input schema, so stages can be rerun or skipped independently.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.llm import reports
from courtledger.llm.fertility import apply_quality_rules
from courtledger.llm.packing import pack_chunks
from courtledger.llm.simhash import drop_near_duplicates
from courtledger.llm.substrings import deduplicate_substrings
from courtledger.session import build_session
from courtledger.sources.commits import CommitLog, latest_export_path, write_export
from courtledger.sources.workspace import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the corpus labels. Drops nothing if there are no labels."""
    scored = reports.train_toxicity_model(spark, sf_dir).score(
        _pack_doc_struct(docs, "text")
    )
    return scored.filter(F.col("score") < reports.TOXICITY_THRESHOLD).select("doc.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or a tokenisation outlier for its language."""
    with_metrics = reports.with_quality_metrics(
        _pack_doc_struct(docs, "text", "lang")
    ).drop("text")
    return apply_quality_rules(with_metrics).filter("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates using SimHash, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(
        docs, reports.SIMHASH_SHINGLE_WORDS, reports.SIMHASH_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that occur earlier in the corpus and recompute ``n_chars``. Documents left empty are kept."""
    nested_docs = _pack_doc_struct(docs, "doc_id", "text").withColumn(
        "doc", F.col("doc").withField("text", F.lit(""))
    )
    deduplicated = deduplicate_substrings(nested_docs, reports.REPEAT_WINDOW)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("doc.n_chars")
    )
    updated_doc = (
        F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return deduplicated.select(updated_doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its training sequence id, offset in that sequence and token ids."""
    packed = pack_chunks(reports.build_document_chunks(docs), reports.SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run_stages(
    spark: SparkSession, sf_dir: str, output: str
) -> Iterator[tuple[str, DataFrame]]:
    """Run each stage, write its result as Parquet under ``output``, and yield its name and the reloaded result.

    Stages with committed output are skipped, so an interrupted job can resume. Use a separate directory per corpus.
    """
    docs = reports.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        if not CommitLog(spark, stage_dir).commits():
            write_export(
                stage(spark, docs, sf_dir), stage_dir, "parquet", compression="zstd"
            )
        docs = spark.read.parquet(latest_export_path(spark, stage_dir))
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on the corpus in ``sf_dir`` using a scratch directory, and return the packed chunks."""
    *_, (_, packed) = run_stages(spark, sf_dir, scratch_folder(spark, "pipeline"))
    return packed


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    args = parser.parse_args()
    for name, df in run_stages(build_session(), args.corpus, args.output):
        print(f"{name}: {df.count():,} rows")


def _pack_doc_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``doc`` struct, so derived columns cannot overwrite input columns."""
    return docs.select(F.struct("*").alias("doc"), *columns)


if __name__ == "__main__":
    main()
