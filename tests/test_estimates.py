"""Tests that approximate results fall within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, collect_list, floor, sort_array, sqrt, when

from loanloom.marts.sql import FACT_LOAN_APPLICATIONS
from loanloom.reports import estimates, queries
from tests.support import collect_rows, run_sql

FACT = f"({FACT_LOAN_APPLICATIONS})"


def assert_percentiles(
    actual: dict, values_by_group: dict, quantiles: tuple[float, ...]
) -> None:
    assert actual.keys() == values_by_group.keys()
    for group, values in values_by_group.items():
        count, *percentiles = actual[group]
        assert count == len(values)
        for quantile, value in zip(quantiles, percentiles, strict=True):
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.001) * count + 1
            assert bisect_right(values, value) >= (quantile - 0.001) * count - 1


def assert_heavy_hitters(estimated_counts: dict, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.001 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_income_cutpoints(spark, data_dir):
    incomes_sql = f"list(income ORDER BY income) FROM {FACT} WHERE income IS NOT NULL"
    groups = run_sql(
        f"""SELECT 'overall', NULL, {incomes_sql} HAVING count(*) > 0 UNION ALL
            SELECT 'education', education, {incomes_sql} AND education IS NOT NULL GROUP BY education""",
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_income_cutpoints(spark, data_dir))
    }
    assert_percentiles(actual, {row[:2]: row[2] for row in groups}, (0.25, 0.5, 0.75))


def test_lateness_percentiles(spark, data_dir):
    groups = run_sql(
        """SELECT loan_type, list(days_late ORDER BY days_late)
           FROM installments JOIN previous_loans USING (previous_loan_id)
           WHERE days_late IS NOT NULL GROUP BY loan_type""",
        data_dir,
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(queries.approx_lateness_percentiles(spark, data_dir))
    }
    assert_percentiles(actual, dict(groups), (0.5, 0.9, 0.99))


def test_percentiles_merge_across_skewed_partitions(spark):
    large_df = spark.range(0, 300_000, 1, 3).selectExpr(
        "id % 2 AS kind", "id * 7919 % 300000 AS value"
    )
    small_df = spark.range(0, 4_000, 1, 40).selectExpr(
        "nullif(id % 3, 2) AS kind", "500000 + id DIV 7 AS value"
    )
    df = large_df.union(small_df)
    groups = dict(df.groupBy("kind").agg(sort_array(collect_list("value"))).collect())
    actual_df = estimates.estimate_percentiles(
        df, ["kind"], "value", [1, 50, 99], count="values"
    )
    assert_percentiles(
        {row[0]: row[1:] for row in collect_rows(actual_df)}, groups, (0.01, 0.5, 0.99)
    )


def test_distinct_loans(spark, data_dir):
    exact_rows = run_sql(
        """SELECT delivery_no, count(*), count(DISTINCT sk_id_prev),
                  (SELECT count(DISTINCT sk_id_prev) FROM raw_payments WHERE delivery_no <= p.delivery_no)
           FROM raw_payments p GROUP BY delivery_no ORDER BY delivery_no""",
        data_dir,
    )
    for actual, expected in zip(
        collect_rows(queries.approx_distinct_loans(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - count) <= 0.02 * count
            for estimate, count in zip(actual[2:], expected[2:])
        )


def test_sketches_merge_across_partitions_and_deliveries(spark):
    delivery_no = (col("id") % 3).cast("int").alias("delivery_no")
    loan_id = when(col("id") % 3 > 0, col("id") % 200_000).alias("sk_id_prev")
    actual = collect_rows(
        estimates.estimate_distinct_loans(
            spark.range(0, 600_000, 1, 20).select(delivery_no, loan_id)
        )
    )
    assert actual[0] == (0, 200_000, 0, 0)
    assert all(
        abs(estimate - 200_000) < 4000 for row in actual[1:] for estimate in row[2:]
    )


def test_heavy_hitters(spark, data_dir):
    actual = queries.approx_heavy_keys(spark, data_dir).collect()
    key_by_table = {
        "raw_bureau": "sk_id_curr",
        "raw_previous": "sk_id_curr",
        "raw_payments": "sk_id_prev",
    }
    for table, key in key_by_table.items():
        exact_counts = run_sql(
            f"SELECT {key}, count(*) FROM {table} WHERE {key} IS NOT NULL GROUP BY 1",
            data_dir,
        )
        assert_heavy_hitters(
            {value: count for name, value, count in actual if name == table},
            dict(exact_counts),
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    """Key n has about 2n rows, up to n = 300, so many keys lie close to the threshold."""
    permuted_id = col("id") * 7919 % 200_000
    key = when(permuted_id < 90_000, floor(sqrt(permuted_id))).otherwise(permuted_id)
    df = spark.range(0, 200_000, 1, 6).select(key.alias("key"))
    exact_counts = dict(df.groupBy("key").count().collect())
    assert_heavy_hitters(
        dict(estimates.find_heavy_hitters(df, "key").collect()), exact_counts
    )


def test_sampled_default_rates(spark, data_dir):
    exact_sql = f"SELECT education, count(*), avg(target) FROM {FACT} WHERE target IN (0, 1) GROUP BY education"
    expected = {
        row[0]: row[1:] for row in run_sql(exact_sql, data_dir) if row[0] is not None
    }
    actual = {
        row[0]: row[1:]
        for row in collect_rows(queries.approx_sample_rates(spark, data_dir))
    }
    assert actual.keys() <= expected.keys()
    for education, (count, rate) in expected.items():
        sample_size, estimate = actual.get(education, (0, None))
        assert abs(sample_size - 0.1 * count) <= 1.5 * math.sqrt(count) + 5
        assert (
            not sample_size
            or abs(estimate - rate)
            <= 5 * math.sqrt(rate * (1 - rate) / sample_size) + 3 / sample_size
        )
