"""Corpus-level reports. Each takes a SparkSession and a directory of ``<table>.parquet`` files.

The tables are ``documents``, ``pages``, ``embeddings`` and ``benchmark``. Text and list outputs are reported
as digests, so that two runs can be compared without reading the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    size,
    substr,
    transform,
    trim,
)

from loanloom.llm import recipe
from loanloom.llm.batches import stage, text_or_empty
from loanloom.llm.decontamination import MatchLimits, find_overlaps
from loanloom.llm.language_id import fit_language_model, predict_language
from loanloom.llm.main_text import extract_main_text
from loanloom.llm.mixing import plan_mix, word_count
from loanloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from loanloom.llm.neighbours import nearest_neighbours
from loanloom.llm.personal_data import find_personal_data, fit_span_model
from loanloom.llm.personal_patterns import CERTAIN_KINDS
from loanloom.llm.recipe import read_table
from loanloom.llm.repeated_passages import remove_repeated_passages
from loanloom.llm.sharding import assign_shards
from loanloom.llm.url_examples import build_seed_examples
from loanloom.llm.url_filter import fit_url_model, classify_urls


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report counts and a digest of each document's ``certain`` PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, sf_dir, "documents")
    certain_spans = F.filter("personal_spans", lambda span: span["certain"])
    return find_personal_data(documents, fit_span_model(documents)).select(
        "doc_id",
        *map(count_spans, CERTAIN_KINDS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("personal_spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram or a complete benchmark item."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(
        documents, benchmark, MatchLimits(words=10, coverage=1.0)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word count, its source's total and target, and the words sampled by the default mix."""
    columns = ("doc_id", col("source").cast("string"), word_count("text"))
    sizes = stage(
        read_table(spark, sf_dir, "documents")
        .select(*columns)
        .toDF("key", "source", "size")
    )
    mix = plan_mix(sizes, recipe.source_weights, recipe.MIX_SCALE, recipe.MAX_COPIES)
    return mix.with_copies(sizes, col("key"), col("source"), col("size")).select(
        col("key").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's predicted language and whether it was held out from training."""
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", recipe.is_held_out()
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return predict_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's shard, with the shard's hash prefix and size."""
    return assign_shards(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "shard_id",
        substr(F.bin("shard_id"), lit(2)).alias("prefix"),
        "depth",
        "shard_rows",
        "shard_bytes",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's count of words in duplicated 35-word passages, and a digest of the remaining text."""
    normalised_text = trim(
        regexp_replace(text_or_empty("kept_text"), r"\s(?:\s+|(?<! ))", " ")
    )
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share at least 80% of their two-word shingles."""
    documents = read_table(spark, sf_dir, "documents")
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words=2, threshold=0.8)
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL with the default rules, falling back to a model trained on the seed examples."""
    model = fit_url_model(build_seed_examples(spark))
    classified = classify_urls(
        read_table(spark, sf_dir, "pages"), model, recipe.URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5
    )
