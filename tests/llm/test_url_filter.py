"""All URLs in these tests are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from loanloom.llm.recipe import URL_RULES
from loanloom.llm.url_examples import build_seed_examples
from loanloom.llm.url_filter import (
    UrlModel,
    fit_url_model,
    extract_host,
    classify_urls,
    extract_path,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, frame

PAGES_SCHEMA = "page_id long, url string"
EXAMPLES_SCHEMA = "url string, blocked boolean"

URL_FILTER_CASES = {
    "https://shop.COM/Sale?x=/en/": ("shop.com", "/Sale", "com/", "allow"),
    "http://example.com/en/1#top": ("example.com", "/en/1", "example.com/en/", "block"),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "x://É.net/fr/a://b\nc": ("É.net", "/fr/a://b\nc", "net/fr/", "block"),
    "http://a.net/FR/": ("a.net", "/FR/", None, "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://a.com:80/": ("a.com:80", "/", None, "allow"),
    "http://net/es/"
    + "x" * 100_000: ("net", "/es/" + "x" * 100_000, "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def examples(spark):
    return build_seed_examples(spark).withColumn(
        "held_out", pmod(xxhash64("url"), 4) == 0
    )


@pytest.fixture(scope="module")
def model(spark, examples) -> UrlModel:
    unlabelled_df = frame(spark, EXAMPLES_SCHEMA, [("http://a.example/", None)])
    return fit_url_model(
        examples.filter("NOT held_out").drop("held_out").union(unlabelled_df)
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    pages_df = frame(spark, PAGES_SCHEMA, [*enumerate(URL_FILTER_CASES)] * 2)
    classified_df = classify_urls(
        with_conflicting_columns(pages_df).withColumn("host", lit(1)), model, URL_RULES
    )
    actual = [
        (row.host, row.path, row.rule, row.verdict)
        for row in collect_sorted(classified_df, "page_id")
    ]
    assert actual[0::2] == actual[1::2] == list(URL_FILTER_CASES.values())
    assert_conflicting_columns_preserved(classified_df)


def test_classifies_held_out_urls_without_python_udfs_or_shuffles(examples, model):
    classified_df = classify_urls(examples.filter("held_out"), model)
    assert (
        np.mean(
            [(row.verdict == "block") == row.blocked for row in classified_df.collect()]
        )
        >= 0.95
    )
    assert not any(
        operator in get_executed_plan(classified_df)
        for operator in ("Python", "Exchange")
    )


def test_weights_minimise_regularised_loss(examples, model):
    features = model.slots(extract_host("url"), extract_path("url"))
    num_weights = len(model.weights)
    rows = examples.filter("NOT held_out").select("blocked", features).collect()
    feature_matrix = np.array(
        [
            np.bincount(indices, minlength=num_weights) / len(indices) ** 0.5
            for _, indices in rows
        ]
    )
    feature_matrix[:, -1] = 1
    residuals = 1 / (1 + np.exp(-feature_matrix @ model.weights)) - [
        blocked for blocked, _ in rows
    ]
    assert (
        np.linalg.norm(residuals @ feature_matrix / len(rows) + 1e-4 * model.weights)
        < 1.1e-3
    )


def test_empty_tables(spark, model):
    assert classify_urls(frame(spark, PAGES_SCHEMA, []), model).count() == 0
    untrained_model = fit_url_model(frame(spark, EXAMPLES_SCHEMA, []))
    row = classify_urls(
        frame(spark, PAGES_SCHEMA, [(1, "http://a.example/")]), untrained_model
    ).first()
    assert (row.block_score, row.verdict) == (0.5, "allow")
