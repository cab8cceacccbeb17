"""Helpers for building and checking small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "É\u00a0ß 😀\x00",
    "a a a a a a a a a a a a",
]

# Column names that the operators use internally, plus one that needs quoting.
_INTERNAL_COLUMN_NAMES = (
    "computed key spans row size node slot slots shards quota loser meta.origin".split()
)


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    return frame(spark, "doc_id long, text string", enumerate(texts)).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(f"my {name}") for name in _INTERNAL_COLUMN_NAMES}
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.collect()
    assert rows and len(set(result_df.columns)) == len(result_df.columns)
    for row in rows:
        assert row.tags == {"a": 1}
        assert all(row[name] == f"my {name}" for name in _INTERNAL_COLUMN_NAMES)


def prose(seed: int, num_words: int, vocab_size: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> str:
    rng = random.Random(seed)
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(edited_words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[sort_key])


def run_corpus_sql(sql: str, corpus_dir: Path) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        return connection.sql(sql).fetchall()
