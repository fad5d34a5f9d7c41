"""Reports that run each operator with its production settings on a corpus stored as a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and ``pages``
(page_id, url, html). A report has one row per document, page or chunk, with digests in place of text and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.llm.bpe import encode_and_decode
from courtledger.llm.fertility import apply_quality_rules, with_text_metrics
from courtledger.llm.frames import long_to_hex, sanitize_text
from courtledger.llm.line_quality import fit_line_quality
from courtledger.llm.packing import chunk_documents, pack_chunks
from courtledger.llm.sharding import assign_shards
from courtledger.llm.simhash import with_components, with_simhash
from courtledger.llm.substrings import deduplicate_substrings
from courtledger.llm.toxicity import ToxicityModel, fit_toxicity
from courtledger.llm.training import assign_fold
from courtledger.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from courtledger.llm.vocabularies import vocabulary_path

# Crawl URL filter rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
TOXICITY_THRESHOLD = 0.5
LINE_QUALITY_THRESHOLD = 0.7
REPEAT_WINDOW = 20
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, its longest match in ``URL_RULES``, and whether it is allowed."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(
        read_corpus_table(spark, folder, "pages").select("page_id", "url"), rules
    ).drop("url")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the 20% held out for evaluation."""
    train_labels = read_corpus_table(spark, folder, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return fit_toxicity(_texts(spark, folder), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    scored = train_toxicity_model(spark, folder).score(_texts(spark, folder))
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        _predicted_label(TOXICITY_THRESHOLD),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words that duplicate an earlier passage, and a digest of the remaining text."""
    # Single spaces are by far the most common separator, so the pattern skips them.
    normalized_text = F.trim(
        F.regexp_replace(sanitize_text("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = deduplicate_substrings(
        _texts(spark, folder), REPEAT_WINDOW
    ).withColumn("text", normalized_text)
    num_spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    num_words = F.col("n_removed") + num_spaces + (F.col("text") != "").cast("int")
    return deduplicated.select(
        "doc_id",
        num_words.alias("n_words"),
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
    )


def with_quality_metrics(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Add text metrics using a multilingual byte-level vocabulary and a byte-fallback vocabulary."""
    ranks_path = vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_folder)
    return with_text_metrics(
        docs, ranks_path, vocabulary_path("piece_bpe_32k.model", tokenizer_folder)
    )


def quality_verdicts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's counts, token metrics, quality filter result and any rejection reasons."""
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "lang"
    )
    evaluated = apply_quality_rules(
        with_quality_metrics(docs, tokenizer_folder).drop("text")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def build_document_chunks(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenise documents into chunks that fit a training sequence, each with the CRC-32 of its token ids."""
    tokenizer_path = vocabulary_path("byte_bpe_50k.json", tokenizer_folder)
    chunks = chunk_documents(
        docs.select("doc_id", "text"), tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def packing_layout(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document chunk with its training sequence id and offset."""
    return pack_chunks(
        build_document_chunks(_texts(spark, folder), tokenizer_folder).drop("ids"),
        SEQUENCE_TOKENS,
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by byte size, and identical texts are adjacent."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = _texts(spark, folder).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    assigned = assign_shards(records, NUM_SHARDS, key=["text_crc32", "size", "doc_id"])
    return assigned.withColumn("grown_shard", F.lit(None).cast("int"))


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, a digest of its token ids, and a digest of the decoded bytes."""
    ranks_path = vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_folder)
    return encode_and_decode(_texts(spark, folder), ranks_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fraction of text in high-quality lines and whether its label was held out."""
    docs = _texts(spark, folder)
    held_out = assign_fold("doc_id", 4).eqNullSafe(2)
    scored = fit_line_quality(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    ).score(docs)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(LINE_QUALITY_THRESHOLD),
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    fingerprinted = with_simhash(_texts(spark, folder), SIMHASH_SHINGLE_WORDS).drop(
        "text"
    )
    return with_components(fingerprinted, SIMHASH_DISTANCE).withColumn(
        "fingerprint", long_to_hex(F.col("fingerprint"))
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _is_toxicity_holdout() -> Column:
    return assign_fold("doc_id", 5).eqNullSafe(0)


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
