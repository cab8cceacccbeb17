import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from loanloom.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    plan_mix,
    word_count,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    split_on_whitespace,
    collect_sorted,
    documents,
    with_conflicting_columns,
)
from tests.support import frame

SIZES_SCHEMA = "key long, source string, size long"
DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def collect_mixture(sizes_df, weights, **options) -> list:
    mix = plan_mix(sizes_df, weights, **options)
    return collect_sorted(
        mix.with_copies(sizes_df, col("key"), col("source"), col("size")), "key"
    )


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 40, "c": 150, "d": 0, "e": 9}
    weights = {"a": 3, "b": 2, "c": 1, "d": 5}
    assert compute_capped_targets(sizes, weights, Fraction(300), 2) == {
        "a": 20,
        "b": 80,
        "c": 200,
        "d": 0,
        "e": 0,
    }


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "a\x0bb\x0cc\x1cd\x85e", "long " * 100_000]
    rows = collect_sorted(
        documents(spark, texts).withColumn("size", word_count("text"))
    )
    assert [row.size for row in rows] == [
        len(split_on_whitespace(text)) for text in texts
    ]


def test_tilted_sampling_rates_match_targets_and_copies_approximate_them(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 2000
        + ["grows"] * 400
        + ["capped"] * 50
        + [None] * 300
        + ["unweighted"] * 9
    )
    rows = [
        (i, source, int(rng.lognormvariate(4, 1.5))) for i, source in enumerate(sources)
    ]
    rows += [
        (9000, "single", 100_000),
        (9001, "blank", 0),
        *[(9002 + i, "ties", 500) for i in range(40)],
    ]
    weights = {
        "hot": 4,
        "grows": 3,
        "capped": 5,
        None: 0.2,
        "single": 4,
        "blank": 1,
        "ties": 0.7,
    }
    result = collect_mixture(
        frame(spark, SIZES_SCHEMA, rows).repartition(5), weights, scale=0.8
    )
    assert result == collect_mixture(
        frame(spark, SIZES_SCHEMA, rows[::-1]).repartition(2), weights, scale=0.8
    )

    targets = {row.source: row.target for row in result}
    assert sum(targets.values()) == pytest.approx(0.8 * sum(size for *_, size in rows))
    assert (
        targets["hot"] / targets["grows"] == pytest.approx(4 / 3)
        and targets["unweighted"] == 0
    )
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-6
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size for row in source_rows if 1e-9 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_upsampling_preserves_document_columns(spark):
    rows = [
        (1, "a", "x y"),
        (2, None, "z"),
        (2, None, "z"),
        (None, "a", "v w"),
        (4, "a", None),
        (5, "b", ""),
    ]
    corpus_df = with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))
    result_df = mix_sources(corpus_df, lambda sources: [1] * len(sources), scale=2)
    assert Counter(row.doc_id for row in result_df.collect()) == {1: 2, 2: 4, None: 2}
    assert result_df.columns == corpus_df.columns
    assert_conflicting_columns_preserved(result_df)


def test_handles_empty_table_and_rejects_too_many_sources(spark):
    assert mix_sources(frame(spark, DOCUMENTS_SCHEMA, []), {"a": 1}).count() == 0
    with pytest.raises(ValueError, match="more than 2 sources"):
        plan_mix(
            frame(spark, SIZES_SCHEMA, [(i, str(i), 1) for i in range(3)]),
            {},
            max_sources=2,
        )
