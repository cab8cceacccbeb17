from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from loanloom.functions import aggregates, parsing
from tests.support import frame

# Synthetic, deliberately malformed numeric strings.
INVALID_NUMERIC_STRINGS = [
    "12d",
    "1f",
    "1,250.00",
    "0x1F",
    "NAN",
    " ",
    "１２",
    "\t7",
    "1250\n",
    ".",
    "1e",
    "--1",
    "1 2",
    " NA",
]


def evaluate(spark, column_fn, inputs) -> dict:
    df = frame(spark, "text string", [(text,) for text in inputs])
    return dict(df.select("text", column_fn(col("text"))).collect())


def to_decimal_values(expected: dict) -> dict:
    return {text: amount and Decimal(amount) for text, amount in expected.items()}


def test_parse_number_handles_supported_formats(spark):
    expected = {
        **dict.fromkeys(
            ["1250", "1250.0", "+1250.", " 12500e-1 ", "1.25E+3", "01250"], 1250.0
        ),
        **dict.fromkeys(["inf", "+INF", " Infinity ", "1e999"], float("inf")),
        **{"-.5": -0.5, "-iNfInItY": float("-inf")},
    }
    assert evaluate(spark, parsing.parse_number, expected) == expected


def test_malformed_numbers_parse_to_null_but_are_not_missing(spark):
    assert evaluate(
        spark, parsing.parse_number, INVALID_NUMERIC_STRINGS
    ) == dict.fromkeys(INVALID_NUMERIC_STRINGS)
    assert evaluate(
        spark, parsing.is_missing, INVALID_NUMERIC_STRINGS
    ) == dict.fromkeys(INVALID_NUMERIC_STRINGS, False)


def test_missing_tokens_are_treated_as_null(spark):
    inputs = [None, *parsing.MISSING_TOKENS]
    assert evaluate(spark, parsing.is_missing, inputs) == dict.fromkeys(inputs, True)
    assert evaluate(spark, parsing.null_if_missing, inputs) == dict.fromkeys(inputs)
    assert evaluate(spark, parsing.parse_number, inputs) == dict.fromkeys(inputs)


def test_to_money_uses_float32_precision(spark):
    expected = {
        "1234567.89": "1234567.88",
        "16777217": "16777216",
        "0.125": "0.13",
        "-0.125": "-0.13",
        "1.005": "1.00",
        "9999999999999.99": "9999999827968",
        "1e13": None,
        "-inf": None,
    }
    actual = evaluate(
        spark, lambda text: parsing.to_money(parsing.parse_number(text)), expected
    )
    assert actual == to_decimal_values(expected)


def test_exact_money_rounds_without_floating_point_error(spark):
    expected = {
        "1234567.89": "1234567.89",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00" + "4" + "9" * 60: "1.00",
        " 12500e-1 ": "1250",
        "0e999": "0",
        "9999999999999.996": "10000000000000",
        "1e13": None,
        "12d": None,
    }
    assert evaluate(spark, parsing.exact_money, expected) == to_decimal_values(expected)


def test_days_are_truncated_toward_zero(spark):
    expected = {
        "-3.9": -3,
        "3.9": 3,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "-2147483648": None,
    }
    assert (
        evaluate(
            spark, lambda text: parsing.to_day(parsing.parse_number(text)), expected
        )
        == expected
    )


def test_clamping_preserves_nulls(spark):
    expected = {"-7": 0, "7": 7, None: None}
    assert (
        evaluate(
            spark, lambda text: parsing.clamp_non_negative(text.cast("int")), expected
        )
        == expected
    )


def test_rounded_mean_avoids_double_rounding(spark):
    amount = when(col("id") == 0, 100).otherwise(0).cast("decimal(15,2)")
    rounded_twice, rounded_once = (
        spark.range(20_001)
        .agg(F.round(avg(amount), 2), aggregates.rounded_mean(amount))
        .first()
    )
    assert (rounded_twice, rounded_once) == (Decimal("0.01"), Decimal("0.00"))


@pytest.mark.parametrize(
    ("total", "count", "expected"),
    [(1, 8, "0.13"), (-1, 8, "-0.13"), (5 * 10**9, 10**12 + 1, "0.00"), (5, 0, None)],
)
def test_ratios_round_half_away_from_zero(spark, total, count, expected):
    (actual,) = (
        spark.range(1).select(aggregates.rounded_ratio(lit(total), lit(count))).first()
    )
    assert actual == (expected and Decimal(expected))


def test_aggregates_apply_frequency_weights(spark):
    df = frame(spark, "flag int, copies bigint", [(1, 1), (0, 2), (None, 50)])
    agg_exprs = (
        f("flag", "copies")
        for f in (aggregates.percentage, aggregates.rounded_mean, aggregates.mean)
    )
    assert tuple(df.agg(*agg_exprs).first()) == (
        Decimal("33.33"),
        Decimal("0.33"),
        pytest.approx(1 / 3),
    )
