"""Plain DuckDB SQL equivalents of the model queries that have exact results."""

from collections.abc import Sequence

from loanloom.functions.sql import union_all
from loanloom.ingest.sql import DEDUPLICATED_BORROWERS
from loanloom.marts.sql import FACT_LOAN_APPLICATIONS
from loanloom.models.risk_factors import ATTRIBUTES, MEASURES
from loanloom.reports.sql import FACT_WITH_GENDER

LABELLED_APPLICATIONS = f"""
SELECT DISTINCT * EXCLUDE (occupation_type, years_employed)
FROM ({FACT_LOAN_APPLICATIONS}) WHERE target IN (0, 1)
"""


def _auc_sql(measure: str) -> str:
    """Build the AUC query, deriving the Mann-Whitney statistic from the sum of the defaults' mid-ranks."""
    mid_rank = f"rank() OVER (ORDER BY {measure}) + (count(*) OVER (PARTITION BY {measure}) - 1) / 2"
    return f"""
    SELECT '{measure}' AS measure_name, count(*) FILTER (target = 1) AS defaults,
           count(*) FILTER (target = 0) AS non_defaults,
           (sum(mid_rank * target) - defaults * (defaults + 1) / 2) / nullif(defaults * non_defaults, 0)
               AS auc
    FROM (SELECT target, {mid_rank} AS mid_rank FROM ({LABELLED_APPLICATIONS}) WHERE {measure} IS NOT NULL)
    """


MEASURE_SEPARATION = union_all(*map(_auc_sql, MEASURES))


def _divergence_sql(
    source_sql: str, attributes: Sequence[str], in_first_group: str, output_col: str
) -> str:
    def build_attribute_query(attribute: str) -> str:
        return f"""
        WITH counts AS (SELECT count(*) FILTER ({in_first_group}) AS a, count(*) FILTER (NOT ({in_first_group})) AS b
                        FROM ({source_sql}) GROUP BY {attribute}),
             shares AS (SELECT *, (a + 0.5) / sum(a + 0.5) OVER () AS p, (b + 0.5) / sum(b + 0.5) OVER () AS q
                        FROM counts)
        SELECT '{attribute}' AS attribute, count(*) AS levels,
               if(sum(a) > 0 AND sum(b) > 0, sum((p - q) * ln(p / q)), NULL) AS {output_col}
        FROM shares HAVING count(*) > 0
        """

    return union_all(*map(build_attribute_query, attributes))


ATTRIBUTE_INFORMATION = _divergence_sql(
    f"FROM ({FACT_WITH_GENDER}) WHERE target IN (0, 1)",
    ATTRIBUTES,
    "target = 1",
    "information_value",
)

_STORED_AND_NEW_APPLICANTS = f"""
SELECT * REPLACE (if(income >= 500000, 10, floor(income / 50000)) AS income)
FROM (SELECT *, true AS is_stored FROM borrowers UNION ALL SELECT *, false FROM ({DEDUPLICATED_BORROWERS}))
"""

POPULATION_DRIFT = _divergence_sql(
    _STORED_AND_NEW_APPLICANTS,
    ("gender", "income", "education", "family_status"),
    "is_stored",
    "stability_index",
)
