"""Reference queries in plain DuckDB SQL for the pipeline results."""

from loanloom.functions.sql import rounded_ratio, total, union_all
from loanloom.marts.sql import FACT_LOAN_APPLICATIONS, build_post_load_query
from loanloom.quality.sql import QUALITY_REPORT
from loanloom.reports import sql as reports

_KPIS_AND_TESTS = f"""
SELECT * FROM ({reports.PORTFOLIO_KPIS}) POSITIONAL JOIN (
    SELECT CAST(count(*) FILTER (NOT passed) AS INTEGER) AS failed_tests,
           CAST(sum(failures) AS BIGINT) AS test_failures
    FROM ({QUALITY_REPORT}))
"""

WAREHOUSE_REFRESH = union_all(
    f"SELECT 'before' AS stage, * FROM ({_KPIS_AND_TESTS})",
    f"SELECT 'after' AS stage, * FROM ({build_post_load_query(_KPIS_AND_TESTS)})",
)

TOP_RISKY_BORROWERS = f"""
SELECT if(target = 1, 'defaulted', 'non_defaulted') AS list_name, * EXCLUDE (target)
FROM ({reports.RISK_RANKING}) WHERE target IN (0, 1)
"""


def _result_set_summary_sql(
    dataset: str, query: str, control_col: str | None = None
) -> str:
    control_total = total(control_col) if control_col else "CAST(NULL AS DECIMAL(25,2))"
    aggregates = f"count(*) AS row_count, {control_total} AS control_total"
    return f"SELECT '{dataset}' AS dataset, {aggregates} FROM ({query})"


DASHBOARD_REFRESH = union_all(
    _result_set_summary_sql("portfolio_kpis", reports.PORTFOLIO_KPIS, "total_defaults"),
    _result_set_summary_sql(
        "risk_by_education", reports.RISK_BY_EDUCATION, "default_rate_pct"
    ),
    _result_set_summary_sql(
        "risk_by_occupation", reports.RISK_BY_OCCUPATION, "default_rate_pct"
    ),
    _result_set_summary_sql(
        "income_segments", reports.INCOME_SEGMENTS, "avg_credit_exposure"
    ),
    _result_set_summary_sql(
        "top_risky_borrowers", TOP_RISKY_BORROWERS, "total_overdue_amount"
    ),
    _result_set_summary_sql(
        "cohort_payment_behavior", reports.COHORT_PAYMENT_BEHAVIOR, "days_late"
    ),
    _result_set_summary_sql(
        "loan_distribution", f"{reports.LOAN_DISTRIBUTION} LIMIT 5000"
    ),
    _result_set_summary_sql("education_options", reports.EDUCATION_OPTIONS),
)

PAYMENT_PAGE = reports.leaderboard(
    f"SELECT DISTINCT borrower_id, avg_days_late FROM ({reports.COHORT_PAYMENT_BEHAVIOR})"
)

COHORT_CUBE = f"""
SELECT grouping(gender) = 1 AS all_genders, gender, grouping(education) = 1 AS all_educations, education,
       income_low, income_high, count(*) AS applications, count(target) AS known_targets,
       count(*) FILTER (target = 1) AS defaults, {total("loan_amount")} AS total_loan_amount
FROM (SELECT *, CAST(floor(income / 10000) AS BIGINT) * 10000 AS income_low,
                CAST(ceil(income / 10000) AS BIGINT) * 10000 AS income_high
      FROM ({reports.FACT_WITH_GENDER}) WHERE income IS NOT NULL)
GROUP BY income_low, income_high, CUBE (gender, education)
"""

COHORT_CUBE_LOOKUP = f"""
WITH answers AS (
    SELECT cohort_id, count(application_id) AS total_applications,
           count(*) FILTER (target = 1) AS total_defaults,
           {rounded_ratio("100 * total_defaults", "count(target)")} AS default_rate_pct,
           {total("loan_amount")} AS total_loan_amount
    FROM cohort_filters c LEFT JOIN ({reports.FACT_WITH_GENDER}) r ON {reports.IS_IN_COHORT}
    WHERE income_min % 10000 = 0 AND income_max % 10000 = 0
    GROUP BY cohort_id)
SELECT cohort_id, answers.* EXCLUDE (cohort_id) FROM cohort_filters LEFT JOIN answers USING (cohort_id)
"""


def _control_totals_sql(
    dataset: str, query: str, exact_cols: str, float_cols: str = ""
) -> str:
    sums = {name: (f"coalesce(sum({name}), 0)", "NULL") for name in exact_cols.split()}
    sums |= {
        name: ("NULL", f"coalesce(fsum({name}), 0)") for name in float_cols.split()
    }
    selects = (f"""
        SELECT '{dataset}' AS dataset, '{name}' AS column_name, count(*) AS row_count,
               count({name}) AS known_values, CAST({exact_sum} AS DECIMAL(38,2)) AS exact_total,
               CAST({float_sum} AS DOUBLE) AS float_total
        FROM result
        """ for name, (exact_sum, float_sum) in sums.items())
    return f"WITH result AS MATERIALIZED ({query}) {union_all(*selects)}"


_RANKING_COLUMNS = "borrower_id application_id loan_amount income target total_credit_amount total_overdue_amount"

REPORTS_FROM_LAYOUTS = union_all(
    _control_totals_sql(
        "fact_loan_applications",
        FACT_LOAN_APPLICATIONS,
        f"""{_RANKING_COLUMNS} years_employed total_bureau_records active_credit_count previous_loan_count
        total_previous_loan_amount""",
        "avg_previous_loan_amount",
    ),
    _control_totals_sql(
        "income_quartile_risk",
        reports.INCOME_QUARTILE_RISK,
        "income_quartile total_applications",
        "default_rate avg_credit_exposure avg_overdue_amount avg_previous_loans",
    ),
    _control_totals_sql(
        "risk_ranking", reports.RISK_RANKING, f"{_RANKING_COLUMNS} risk_rank"
    ),
    _control_totals_sql(
        "payment_behavior",
        reports.PAYMENT_BEHAVIOR,
        "borrower_id previous_loan_id installment_amount payment_amount days_late lateness_rank",
        "avg_days_late_per_borrower",
    ),
)
