"""Build training corpus shards from raw documents. This pipeline is part of ``loanloom.llm``.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage
except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm import recipe
from loanloom.llm.batches import stage
from loanloom.llm.decontamination import decontaminate
from loanloom.llm.language_id import filter_by_language, fit_language_model
from loanloom.llm.mixing import mix_sources
from loanloom.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from loanloom.llm.sharding import assign_shards


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those that match no known language."""
    return filter_by_language(
        docs, fit_language_model(docs.filter(~recipe.is_held_out()))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that quotes a benchmark item, since the surrounding text may leak the answer."""
    return decontaminate(
        docs, recipe.read_table(spark, sf_dir, "benchmark"), max_hit_share=0
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original document id."""
    return mix_sources(docs, recipe.source_weights, recipe.MIX_SCALE, recipe.MAX_COPIES)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a shard. ``sharding.write_shards`` writes the result as one file per shard."""
    return assign_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
