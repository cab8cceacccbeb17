"""Resampling of corpus sources to target weights using entropy balancing.

A document's sampling *rate* is its expected number of copies in the mix. The rates minimize relative entropy
to sampling every document once, subject to each source's target word count and a cap on each rate. By convex
duality they have the form ``min(cap, exp(tilt * size))``, with one exponential tilting parameter per source.
The tilts are solved with Newton's method, using Spark to aggregate the dual's gradient and Hessian.

As a result, upsampling a source never drops a document, downsampling never duplicates one, and both affect
long documents more than short ones. Rates are rounded to copy counts by Pareto sampling: documents are
rounded up in order of a hash-based priority until the source's target is met.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    floor,
    inline,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loanloom.llm.batches import unique_column_name, stage, text_or_empty
from loanloom.operators.frames import create_literal_df

Source = str | None
# Either a mapping from source to weight, or a function returning weights for the sorted sources (null last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

_MAX_ITERATIONS = 200


class _Quota(NamedTuple):
    """A source's word count, target word count, tilt, and priority cutoff for rounding rates up."""

    source_size: int
    target: float
    tilt: float = 0.0
    cutoff: float = 0.0


_QUOTA_SCHEMA = "source string, quota struct<source_size: long, target: double, tilt: double, cutoff: double>"


@dataclass(frozen=True)
class Mix:
    """A corpus sampling plan. A document's copy count depends only on its id, source and size."""

    quotas: Mapping[Source, _Quota]
    max_copies: int
    seed: int

    def with_copies(
        self, df: DataFrame, key: Column, source: Column, size: Column
    ) -> DataFrame:
        """Add ``source_size``, the source's ``target``, and each document's ``rate`` and ``copies``."""
        temp_columns = [
            unique_column_name(df, name)
            for name in ("quota_source", "quota", "mixed_size")
        ]
        quota_source, quota, doc_size = map(col, temp_columns)
        quota_rows = [(name, entry._asdict()) for name, entry in self.quotas.items()]
        quotas_df = create_literal_df(
            df.sparkSession, quota_rows, StructType.fromDDL(_QUOTA_SCHEMA)
        ).toDF(*temp_columns[:2])
        rate = _sampling_rate(quota["tilt"], doc_size, self.max_copies)
        is_rounded_up = coalesce(
            self.priority(key, rate) <= quota["cutoff"], lit(False)
        )
        return (
            df.withColumn(temp_columns[2], size)
            .join(
                broadcast(quotas_df),
                source.cast("string").eqNullSafe(quota_source),
                "left",
            )
            .withColumns(
                {
                    "source_size": quota["source_size"],
                    "target": quota["target"],
                    "rate": rate,
                    "copies": floor(rate) + is_rounded_up.cast("long"),
                }
            )
            .drop(*temp_columns)
        )

    def priority(self, key: Column, rate: Column) -> Column:
        """Return the Pareto sampling priority between 0 and 1, or null for an integer rate.

        The larger the rate's fractional part, the lower the value. Lower values are rounded up first.
        """
        uniform = (shiftrightunsigned(xxhash64(key, lit(self.seed)), 12) + 0.5) / 2**52
        fraction = rate - floor(rate)
        numerator = uniform * (1 - fraction)
        return when(fraction > 0, numerator / (numerator + fraction * (1 - uniform)))

    def adjusted(self, field: str, values: Mapping[Source, float]) -> "Mix":
        updated = {
            source: self.quotas[source]._replace(**{field: value})
            for source, value in values.items()
        }
        return Mix({**self.quotas, **updated}, self.max_copies, self.seed)


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("long")


def plan_mix(
    sizes_df: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    max_sources: int = 100_000,
) -> Mix:
    """Plan a mix with a budget of ``scale`` times the total word count.

    ``sizes_df`` should be materialized and have the columns ``key``, ``source`` and ``size``.

    The budget is allocated to sources by weight. Each target is capped at ``max_copies`` times the source's
    size, and the excess is redistributed to the other sources. Each source ends up within half a document of
    its target. One row per source is collected and broadcast, so more than ``max_sources`` sources raise a
    ``ValueError``.

    Null is treated as a regular source, and sources without a weight are excluded. Documents without words
    get no copies. Rows with the same key, source and size get the same copy count, so they are rounded as
    one document. The plan doesn't depend on partitioning.
    """
    if max_copies < 1 or scale < 0:
        raise ValueError(
            "At least one copy must be allowed, and the scale cannot be negative."
        )
    histogram_df = stage(
        sizes_df.groupBy("source", "size").agg(count("*").alias("documents"))
    )
    totals_df = histogram_df.groupBy("source").agg(
        F.sum(col("size") * col("documents")), F.sum("documents")
    )
    totals = (
        totals_df.orderBy(asc_nulls_last("source")).limit(max_sources + 1).collect()
    )
    if len(totals) > max_sources:
        raise ValueError(f"There are more than {max_sources} sources.")

    source_sizes = {source: total for source, total, _ in totals}
    if callable(weights):
        weights = dict(zip(source_sizes, weights(list(source_sizes)), strict=True))
    targets = compute_capped_targets(
        source_sizes,
        weights,
        Fraction(str(scale)) * sum(source_sizes.values()),
        max_copies,
    )
    mix = Mix(
        {
            source: _Quota(source_sizes[source], float(targets[source]))
            for source in source_sizes
        },
        max_copies,
        seed,
    )
    mix = mix.adjusted("tilt", _solve_tilts(histogram_df, mix))
    return mix.adjusted(
        "cutoff",
        _compute_priority_cutoffs(
            sizes_df, mix, bins=1 + math.isqrt(sum(row[2] for row in totals))
        ),
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Resample the corpus, emitting each row as many times as ``plan_mix`` assigns. Columns are unchanged."""
    input_columns = (col(id_column), col(source).cast("string"), word_count(text))
    mix = plan_mix(
        stage(documents.select(*input_columns).toDF("key", "source", "size")),
        weights,
        scale,
        max_copies,
    )
    wrapped_df = documents.select(struct("*"), *input_columns).toDF(
        "row", "key", "source", "size"
    )
    copy_counts_df = mix.with_copies(wrapped_df, col("key"), col("source"), col("size"))
    return copy_counts_df.select(inline(array_repeat("row", col("copies").cast("int"))))


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    cap: int,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, limiting each source to ``cap`` times its size."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative.")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight,
            Fraction(cap * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def _sampling_rate(tilt: Column, size: Column, cap: int) -> Column:
    return when(
        tilt.isNotNull() & (size > 0), least(exp(tilt * size), lit(cap))
    ).otherwise(0.0)


def _solve_tilts(histogram_df: DataFrame, mix: Mix) -> dict[Source, float]:
    """Solve for each source's tilt using Newton's method on the dual problem.

    Sources are disjoint, so the Hessian is diagonal. The cap makes the gradient non-smooth, so each tilt is
    bracketed, falling back to bisection whenever a Newton step would leave the bracket.
    """
    tilts, brackets = {}, {}
    for source, quota in mix.quotas.items():
        if 0 < quota.target < mix.max_copies * quota.source_size:
            tilts[source] = 0.0
            brackets[source] = (
                min(0, math.log(quota.target / quota.source_size)),
                math.log(mix.max_copies),
            )
        else:
            tilts[source] = math.inf if quota.target else -math.inf

    expected_words = col("documents") * col("size") * col("rate")
    is_unconstrained = (col("rate") < mix.max_copies) | (col("rate") == 1)
    derivative = when(is_unconstrained, expected_words * col("size")).otherwise(0)
    # Decimal sums are order-independent, which keeps the iterations deterministic across runs.
    aggregations = [
        F.sum(term.cast("decimal(38, 9)")).cast("double")
        for term in (expected_words, derivative)
    ]
    for _ in range(_MAX_ITERATIONS):
        if not brackets:
            return tilts
        rates_df = mix.adjusted("tilt", tilts).with_copies(
            histogram_df, lit(0), col("source"), col("size")
        )
        for source, total, curvature in (
            rates_df.groupBy("source").agg(*aggregations).collect()
        ):
            bracket = brackets.pop(source, None)
            target = mix.quotas[source].target
            if bracket is None or math.isclose(
                total, target, rel_tol=1e-7, abs_tol=1e-3
            ):
                continue
            low, high = (
                (bracket[0], tilts[source])
                if total > target
                else (tilts[source], bracket[1])
            )
            newton_tilt = (
                tilts[source] - (total - target) / curvature if curvature else math.nan
            )
            tilts[source] = (
                newton_tilt if low < newton_tilt < high else (low + high) / 2
            )
            brackets[source] = (low, high)
    raise ArithmeticError(
        f"The rates have not converged in {_MAX_ITERATIONS} iterations."
    )


def _compute_priority_cutoffs(
    sizes_df: DataFrame, mix: Mix, bins: int
) -> dict[Source, float]:
    """Compute the priority cutoff for rounding up that brings each source closest to its target.

    To avoid sorting an entire source, priorities are grouped into ``bins`` equal-width bins. Running totals
    locate the bin in which the target is met, and only that bin's documents are sorted.
    """
    size = col("size")
    shortfall = col("missing")
    priority = col("priority")
    # Wrap the source in a struct to make the join key null-safe.
    rates_df = mix.with_copies(sizes_df, col("key"), col("source"), size).withColumns(
        {"priority": mix.priority(col("key"), col("rate")), "source": struct("source")}
    )
    rates_df = rates_df.withColumn("bin", floor(priority * bins))
    bin_totals_df = rates_df.groupBy("source", "target", "bin").agg(
        F.sum(floor("rate") * size).alias("certain"), F.sum(size).alias("size")
    )
    source_window = Window.partitionBy("source")
    preceding_size = (
        F.sum(size).over(source_window.orderBy(asc_nulls_last("bin"))) - size
    )
    cutoff_bins_df = (
        bin_totals_df.withColumn(
            "missing",
            col("target") - F.sum("certain").over(source_window) - preceding_size,
        )
        .filter((shortfall > 0) & col("bin").isNotNull())
        .groupBy("source")
        .agg(F.max("bin").alias("bin"), F.min(shortfall).alias("missing"))
    )
    candidates_df = (
        rates_df.join(broadcast(cutoff_bins_df), ["source", "bin"])
        .groupBy("source", "bin", "missing", "priority")
        .agg(F.sum(size).alias("size"))
        .withColumn(
            "fits",
            F.sum(size).over(source_window.orderBy(priority)) - size / 2 <= shortfall,
        )
    )
    cutoff = F.max(when(col("fits"), priority).otherwise(col("bin") / bins))
    return {
        source: value
        for (source,), value in candidates_df.groupBy("source").agg(cutoff).collect()
    }
