"""Watch lists of applications whose borrowers have the highest overdue amounts in bureau records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc_nulls_first, when

from loanloom.marts.star import StarSchema
from loanloom.operators.copies import COPY_NO_COL, explode_copies
from loanloom.operators.ranking import top_k_with_ties

# Target value -> watch list name.
LIST_NAMES = {1: "defaulted", 0: "non_defaulted"}

_RANKING_COLUMNS = ("total_overdue_amount", "total_credit_amount")
_COLUMNS = (
    "borrower_id",
    "application_id",
    "loan_amount",
    "income",
    "target",
    "total_credit_amount",
    "total_overdue_amount",
)


def risk_ranking(star: StarSchema, k: int = 10) -> DataFrame:
    """Return the fact rows with ``risk_rank <= k`` per outcome, with defaulted before non-defaulted.

    Rows are ranked by overdue amount, then exposure. Ties share a rank, so an outcome may exceed ``k`` rows.
    """
    ranked = _get_top_ranked(star.weighted_fact(*_COLUMNS), k)
    return ranked.orderBy(
        desc_nulls_first("target"), "risk_rank", "application_id", COPY_NO_COL
    ).drop(COPY_NO_COL)


def watch_lists(star: StarSchema, k: int = 10) -> DataFrame:
    """Return the risk rankings for defaulted and non-defaulted applications, labelled by ``list_name``."""
    fact = star.weighted_fact(*_COLUMNS).filter(col("target").isin(*LIST_NAMES))
    list_name = coalesce(
        *(when(col("target") == target, name) for target, name in LIST_NAMES.items())
    )
    return (
        _get_top_ranked(fact, k)
        .select(list_name.alias("list_name"), "*")
        .drop("target", COPY_NO_COL)
    )


def _get_top_ranked(fact: DataFrame, k: int) -> DataFrame:
    return explode_copies(
        top_k_with_ties(fact, ["target"], _RANKING_COLUMNS, k, "risk_rank")
    )
