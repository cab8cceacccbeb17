"""Log scaling and standardization of skewed amounts and counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)
from pyspark.sql.types import DoubleType

from loanloom.operators.frames import create_literal_df
from loanloom.schemas import TEXT, struct


def log_scale(measure: Column | str) -> Column:
    """Apply ln(1 + x) to limit the influence of outliers, treating nulls and negatives as 0."""
    return log1p(greatest(measure, lit(0)).cast("double"))


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each log-scaled measure."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, measures: Sequence[str]) -> "Scaling":
        def compute_moments(name: str) -> Column:
            value = log_scale(name)
            # Rounding error can give a constant column a tiny standard deviation, which scaling would amplify.
            stddev = when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
            return F.struct(coalesce(avg(value), lit(0.0)), stddev)

        stats = df.agg(*map(compute_moments, measures)).first()
        return cls(
            {
                name: tuple(moments)
                for name, moments in zip(measures, stats, strict=True)
            }
        )

    def standardized(self) -> Column:
        """Return an array of the measures scaled to zero mean and unit variance. A constant measure becomes 0."""
        return array(
            *(
                (log_scale(name) - mean) / stddev if stddev else lit(0.0)
                for name, (mean, stddev) in self.moments.items()
            )
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        schema = struct(measure_name=TEXT, mean=DoubleType(), deviation=DoubleType())
        return create_literal_df(
            spark, ((name, *moments) for name, moments in self.moments.items()), schema
        )
