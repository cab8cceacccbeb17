"""Borrower cohort filter for the dashboard."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

# Sentinel value that disables a filter.
ALL = "All"

# Step size of the income slider.
INCOME_STEP = 10_000


@dataclass(frozen=True)
class Cohort:
    """A borrower filter with exact matches on gender and education and an inclusive income range.

    A null income never matches. A null gender or education matches only when that filter is ``All``.
    """

    gender: str = ALL
    education: str = ALL
    income_min: int = 0
    income_max: int = 300_000

    @property
    def columns(self) -> list[str]:
        """The columns referenced by ``matches``."""
        return ["income", *self._labels]

    def matches(self) -> Column:
        condition = col("income").between(self.income_min, self.income_max)
        for name, value in self._labels.items():
            condition &= col(name) == value
        return condition

    @property
    def _labels(self) -> dict[str, str]:
        filters = {"gender": self.gender, "education": self.education}
        return {name: value for name, value in filters.items() if value != ALL}


DEFAULT_COHORT = Cohort()
