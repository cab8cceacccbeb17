"""Allow or block pages by URL, using only DataFrame operations.

Curated rules take precedence where they match. All other URLs are classified by a logistic regression on the
hashed character n-grams of the host and path. Classification is a projection: it needs no shuffle or join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from loanloom.llm.batches import unique_column_name, stage, text_or_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NGRAM_LENGTHS = (3, 4, 5)

_MAX_ITERATIONS = 100
_GRADIENT_TOLERANCE = 1e-3


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hashed feature, followed by the intercept."""

    weights: np.ndarray

    def margin(self, feature_indices: Column) -> Column:
        """Return the log-odds of blocking. Features are normalised for URL length."""
        *weights, intercept = self.weights.tolist()
        weight_array = split(
            lit(",".join(f"{weight:.9g}" for weight in weights)), ","
        ).cast("array<double>")

        def sum_weights(bound_weights: Column) -> Column:
            return aggregate(
                feature_indices, lit(0.0), lambda acc, idx: acc + bound_weights[idx]
            )

        # Bind the array once: Spark skips constant folding for local rows and would parse it per feature.
        return intercept + transform(array(weight_array), sum_weights)[
            0
        ] * _feature_value(feature_indices)

    def slots(self, host: Column, path: Column) -> Column:
        def hash_ngrams(part: Column, namespace: str, length: int) -> Column:
            padded = concat(lit("^"), part, lit("$"))
            ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."))
            return transform(
                ngrams,
                lambda ngram: pmod(
                    F.hash(lit(namespace), ngram), len(self.weights) - 1
                ),
            )

        parts = {"host": host, "path": path}
        return concat(
            *(
                hash_ngrams(part, namespace, n)
                for namespace, part in parts.items()
                for n in _NGRAM_LENGTHS
            )
        )


def extract_host(url_column: str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return translate(
        regexp_extract(text_or_empty(url_column), _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url_column: str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url_column), _HOST_AND_PATH_PATTERN, 2)


def fit_url_model(
    examples: DataFrame,
    num_features: int = 2**14,
    l2_penalty: float = 1e-4,
    max_examples: int = 50_000,
) -> UrlModel:
    """Fit a model to rows of ``url`` and ``blocked``, minimising the mean log loss plus an L2 penalty.

    Inputs with more than ``max_examples`` rows are downsampled to that size by hash. Unlabelled rows are
    ignored, and rows are not deduplicated. With no examples, every score is 0.5.
    """
    initial_model = UrlModel(np.zeros(num_features + 1))
    labelled = examples.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna(subset="label")
    sample = labelled.orderBy(xxhash64("url"), "label").limit(max_examples)
    train_df = stage(
        sample.select(
            "label",
            initial_model.slots(extract_host("url"), extract_path("url")).alias(
                "slots"
            ),
        )
    )
    # The sample size is bounded, so use a single partition to avoid a shuffle on each pass.
    train_df, num_examples = train_df.coalesce(1), train_df.count()

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin = col("margin")
        label = col("label")
        feature_idx = col("slot")
        scored = train_df.withColumn(
            "margin", UrlModel(weights).margin(col("slots"))
        ).select(
            (_sigmoid(margin) - label).alias("error"),
            (
                greatest(margin, lit(0)) + log1p(exp(-F.abs(margin))) - label * margin
            ).alias("loss"),
            _feature_value(col("slots")).alias("value"),
            array_append("slots", num_features).alias("slots"),
        )
        gradient_term = col("error") * when(
            feature_idx < num_features, col("value")
        ).otherwise(1)
        sums = (
            scored.withColumn("slot", explode("slots"))
            .groupBy(feature_idx)
            .agg(F.sum(gradient_term), F.sum("loss"))
        )
        indices, gradient_sums, loss_sums = map(list, zip(*sorted(sums.collect())))
        gradient = l2_penalty * weights
        gradient[indices] += np.array(gradient_sums) / num_examples
        return (
            loss_sums[-1] / num_examples + l2_penalty * weights @ weights / 2,
            gradient,
        )

    return (
        UrlModel(_minimise_lbfgs(evaluate_objective, initial_model.weights))
        if num_examples
        else initial_model
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the model's ``block_score`` and the ``verdict``.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is blocked when
    its score exceeds ``threshold``. A null URL, or one without ``://``, has an empty host and path and is
    scored by the model's intercept alone. Every input row, including duplicates, produces one output row.
    """
    host = col("host")
    path = col("path")
    score = col("block_score")
    features_column = unique_column_name(pages, "slots")
    match_column = unique_column_name(pages, "winner")
    rule_matches = (
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    model_verdict = when(score > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(
            {"host": extract_host(url_column), "path": extract_path(url_column)}
        )
        .withColumn(
            match_column, coalesce(*rule_matches, lit(None).cast("array<string>"))
        )
        .withColumn(features_column, model.slots(host, path))
        .withColumns(
            {
                "rule": col(match_column)[0],
                "block_score": _sigmoid(model.margin(col(features_column))),
            }
        )
        .withColumn("verdict", coalesce(col(match_column)[1], model_verdict))
        .drop(features_column, match_column)
    )


def _feature_value(feature_indices: Column) -> Column:
    return 1 / sqrt(greatest(size(feature_indices), lit(1)))


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking on a strictly convex objective that returns its value and gradient."""
    (value, gradient), history = objective(point), []
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            break
        step = _quasi_newton_step(gradient, history)
        while (trial := objective(point + step))[
            0
        ] > value + 1e-4 * gradient @ step + 1e-9:
            step /= 2
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over previous steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    for step, grad_diff in history[-1:]:
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = direction + step * (
            alphas.pop() - grad_diff @ direction / (step @ grad_diff)
        )
    return direction
