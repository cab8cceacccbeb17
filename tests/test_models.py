import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from loanloom.marts.sql import FACT_LOAN_APPLICATIONS
from loanloom.marts.star import StarSchema, load_star_schema
from loanloom.models import queries, risk_factors, scoring, segments
from loanloom.models.sql import LABELLED_APPLICATIONS
from loanloom.schemas import TABLES
from tests.support import assert_same_rows, collect_rows, run_sql, create_star_schema


def standardized(rows: list[tuple]) -> np.ndarray:
    values = np.log1p([[max(float(value or 0), 0) for value in row] for row in rows])
    has_variance = values.min(axis=0) < values.max(axis=0)
    return np.where(has_variance, values - values.mean(axis=0), 0) / np.where(
        has_variance, values.std(axis=0), 1
    )


def fit_ridge_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method and return the intercept and coefficients."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0] + [2 * penalty] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(design) + ridge @ weights
        hessian = (design.T * probs * (1 - probs)) @ design / len(design) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def test_odds_ratios_match_exact_optimum(spark, data_dir):
    measures = risk_factors.MEASURES
    rows = run_sql(
        f"SELECT target, {', '.join(measures)} FROM ({LABELLED_APPLICATIONS})", data_dir
    )
    expected = {}
    if rows:
        labels = np.array([row[0] for row in rows])
        weights = fit_ridge_logistic(
            standardized([row[1:] for row in rows]), labels, penalty=0.005
        )
        expected = dict(zip(["intercept", *measures], np.exp(weights)))
    assert dict(
        queries.default_logistic_fit(spark, data_dir).collect()
    ) == pytest.approx(expected, rel=1e-11)


def test_constant_features_have_odds_ratio_of_one(spark, tmp_path):
    labels = [0, 0, 0, 1, None]
    star = create_star_schema(
        spark,
        tmp_path,
        loan_applications=[(n, n, 7.1, 0, 0, t) for n, t in enumerate(labels)],
    )
    expected = {"intercept": 1 / 3, **dict.fromkeys(risk_factors.MEASURES, 1)}
    assert dict(risk_factors.odds_ratios(star).collect()) == pytest.approx(expected)


def test_single_class_produces_scores_but_no_odds_ratios(spark, tmp_path, warehouse):
    star = create_star_schema(
        spark, tmp_path, loan_applications=[(n, n, n, 0, 0, 0) for n in range(20)]
    )
    assert risk_factors.odds_ratios(star).isEmpty()
    scores = scoring.train_and_score(star, warehouse).collect()
    assert all(0 < row.default_probability <= 0.5 for row in scores)


def test_holdout_auc_and_calibration(spark, sample_data, warehouse):
    deciles = queries.default_score_deciles(
        spark, str(sample_data / "sf0.1"), warehouse
    ).collect()
    holdout = (
        warehouse[scoring.SCORES_TABLE]
        .where("data_split = 'holdout'")
        .toArrow()
        .to_pandas()
    )
    holdout = holdout.sort_values(["default_probability", "application_id"])
    probs = holdout["default_probability"].to_numpy()
    labels = holdout["target"].to_numpy()

    auc = (
        np.sign(np.subtract.outer(probs[labels == 1], probs[labels == 0])).mean() + 1
    ) / 2
    assert auc >= 0.65
    assert abs(probs.mean() - labels.mean()) <= 0.02
    saved_metrics = warehouse[scoring.QUALITY_TABLE].first()
    assert saved_metrics[1:5] == pytest.approx(
        (len(holdout), labels.mean(), probs.mean(), auc)
    )

    decile_bins = zip(np.array_split(probs, 10), np.array_split(labels, 10))
    expected = [
        (n, len(p), p.max(), p.mean(), y.mean())
        for n, (p, y) in enumerate(decile_bins, start=1)
    ]
    assert_same_rows(deciles, expected)


def test_all_applications_are_scored_by_saved_model(spark, data_dir, warehouse):
    scores = collect_rows(queries.default_scores(spark, data_dir, warehouse))
    split_expr = (
        "if(target IS NULL, 'unlabeled', if(borrower_id % 5 = 0, 'holdout', 'train'))"
    )
    expected = run_sql(
        f"SELECT application_id, borrower_id, {split_expr} FROM loan_applications",
        data_dir,
    )
    assert [row[:3] for row in scores] == sorted(expected)
    assert all(0 <= row[3] <= 1 for row in scores)

    model = PipelineModel.load(warehouse[scoring.QUALITY_TABLE].first().model)
    inputs_df = scoring.build_model_inputs(load_star_schema(spark, data_dir))
    assert_same_rows(scoring.score(model, inputs_df).drop("target").collect(), scores)


def test_holdout_labels_do_not_leak_into_training(awkward, warehouse):
    flipped_target = when(col("borrower_id") % 5 == 0, 1 - col("target")).otherwise(
        col("target")
    )
    tables = {name: awkward[name] for name in TABLES}
    modified = tables | {
        "loan_applications": tables["loan_applications"].withColumn(
            "target", flipped_target
        )
    }
    baseline, actual = (
        collect_rows(scoring.train_and_score(StarSchema(t), warehouse))
        for t in (tables, modified)
    )
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in baseline], abs=1e-9
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_segments_are_compact_clusters_ordered_by_size(spark, data_dir, warehouse):
    columns = ", ".join(["borrower_id", *segments.MEASURES])
    applicants = run_sql(
        f"SELECT DISTINCT {columns} FROM ({FACT_LOAN_APPLICATIONS})", data_dir
    )
    points = standardized([row[1:] for row in sorted(applicants)])
    assignments = collect_rows(queries.borrower_segments(spark, data_dir, warehouse))
    borrower_ids, segment_ids, distances = map(np.array, zip(*assignments))
    assert list(borrower_ids) == sorted(row[0] for row in applicants)

    sizes = [np.sum(segment_ids == n) for n in (1, 2, 3, 4)]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    centroids = np.array([points[segment_ids == n].mean(axis=0) for n in (1, 2, 3, 4)])
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(points)), segment_ids - 1]
    )
    assert np.mean(distance_matrix.argmin(axis=1) + 1 == segment_ids) >= 0.98
    assert np.sum(distances**2) <= 0.6 * np.sum(points**2)

    saved_centroids = np.array(collect_rows(warehouse["segment_means"]))
    assert saved_centroids[:, 1:] == pytest.approx(np.column_stack([sizes, centroids]))
    assert warehouse["segment_scaling"].count() == 4


@pytest.mark.parametrize(
    ("incomes", "expected"),
    [
        ([], []),
        ([5, 5], [1, 1]),
        ([0, None, 70], [1, 1, 2]),
        ([1] * 40 + [2] * 3 + [3] * 2 + [10**9], [1] * 40 + [2] * 3 + [3] * 2 + [4]),
    ],
    ids=["nobody", "one point", "two points", "four points"],
)
def test_up_to_four_distinct_points_each_form_a_segment(
    spark, tmp_path, warehouse, incomes, expected
):
    borrowers = [(n, "F", income) for n, income in enumerate(incomes)]
    star = create_star_schema(
        spark,
        tmp_path,
        borrowers=borrowers,
        loan_applications=[(n, n) for n in range(len(borrowers))],
    )
    assignments = collect_rows(segments.segment_borrowers(star, warehouse))
    assert [row[1] for row in assignments] == expected
    assert [row[2] for row in assignments] == pytest.approx(
        [0] * len(incomes), abs=1e-9
    )


def test_model_inputs_use_job_with_shortest_tenure(spark, tmp_path):
    jobs = [(1, 1, 30, "Accountants"), (2, 1, 1, "Waiters"), (3, 1, None, "Actors")]
    star = create_star_schema(
        spark, tmp_path, borrowers=[(1,)], employment=jobs, loan_applications=[(1, 1)]
    )
    assert scoring.build_model_inputs(star).first().occupation_type == "Waiters"
