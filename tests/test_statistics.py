"""Test the histogram, AUC and divergence operators against their mathematical definitions."""

import math
from collections import Counter
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from loanloom.operators.divergence import compute_divergence
from loanloom.operators.histogram import histogram
from loanloom.operators.separation import area_under_curve
from tests.support import frame, collect_rows


@given(
    st.lists(st.none() | st.integers(-(10**15) + 1, 10**15 - 1), max_size=30),
    st.integers(1, 60),
)
@example([], 5)
@example([7, 7, None], 5)
@example([0, 10, 20, 30], 3)
@example([-(10**15) + 1, -1, 0, 10**15 - 1], 60)
def test_histogram_assigns_amounts_to_exact_bins(spark, cents, num_bins):
    non_null = [value for value in cents if value is not None]
    low = min(non_null, default=0)
    span = max(non_null, default=0) - min(non_null, default=0)
    expected = Counter(
        min(num_bins, 1 + num_bins * (value - low) // (span or 1)) for value in non_null
    )
    df = frame(
        spark,
        "amount decimal(15,2)",
        [(value and Decimal(value) / 100,) for value in cents],
    )
    assert (
        dict(histogram(df, "amount", num_bins, "n").select("bin_no", "n").collect())
        == expected
    )


def test_histogram_shares_bin_edges_across_series_and_applies_weights(spark):
    df = frame(
        spark,
        "series int, days int, copies bigint",
        [(0, -1, 2), (None, 0, 1), (0, 1, 5)],
    )
    assert collect_rows(histogram(df, "days", 3, "n", series=["series"])) == [
        (0, 1, Decimal("-1.00"), Decimal("-0.33"), 2),
        (0, 3, Decimal("0.33"), Decimal("1.00"), 5),
        (None, 2, Decimal("-0.33"), Decimal("0.33"), 1),
    ]


def test_histogram_requires_at_least_one_bin(spark):
    with pytest.raises(ValueError, match="at least one bin"):
        histogram(spark.range(3), "id", 0, "n")


@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 1)), min_size=1, max_size=60)
)
@example([(4, 0), (4, 1), (4, 1)])
@example([(1, 1), (2, 1)])
def test_auc_matches_pairwise_concordance(spark, as_if_large, scored_rows):
    positives, negatives = (
        [score for score, label in scored_rows if label == target] for target in (1, 0)
    )
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    ]
    df = frame(spark, "score int, label int", [*scored_rows, (None, 1)]).withColumn(
        "group", lit("all")
    )
    assert collect_rows(area_under_curve(df, "group", "score", "label")) == [
        (
            "all",
            len(positives),
            len(negatives),
            pytest.approx(sum(pair_scores) / len(pair_scores)) if pair_scores else None,
        )
    ]


def test_divergence_compares_proportions_per_level(spark):
    first = ["a"] * 7 + [None] * 2
    second = ["a"] * 3 + ["b"] * 4
    labelled_rows = [(True, level, 1) for level in first] + [
        (False, level, 1) for level in second
    ]
    df = frame(spark, "is_first boolean, varies string, constant int", labelled_rows)
    proportions = [
        ((first.count(x) + 0.5) / 10.5, (second.count(x) + 0.5) / 8.5)
        for x in ("a", "b", None)
    ]
    assert collect_rows(
        compute_divergence(df, ["varies", "constant"], col("is_first"), "d")
    ) == [
        ("constant", 1, pytest.approx(0)),
        (
            "varies",
            3,
            pytest.approx(sum((p - q) * math.log(p / q) for p, q in proportions)),
        ),
    ]
    assert collect_rows(compute_divergence(df, ["varies"], lit(True), "d")) == [
        ("varies", 3, None)
    ]
