"""Reference implementations of the report queries in DuckDB SQL. DuckDB sorts nulls last by default."""

from loanloom.functions.sql import percentage, rounded_mean, total
from loanloom.ingest.sql import PAYMENT_DEDUP_COLUMNS
from loanloom.marts.sql import FACT_LOAN_APPLICATIONS
from loanloom.reports.income import QUARTILE_LABELS

FACT_WITH_GENDER = f"""
SELECT f.*, gender FROM ({FACT_LOAN_APPLICATIONS}) f LEFT JOIN borrowers USING (borrower_id)
"""
_FACT = f"({FACT_LOAN_APPLICATIONS})"
_COHORT_FACT = f"(FROM ({FACT_WITH_GENDER}) WHERE income BETWEEN 0 AND 300000)"
_PAYMENTS = "(SELECT borrower_id, i.* FROM installments i JOIN previous_loans USING (previous_loan_id))"
_DEFAULT_RATE = f"""{percentage("target")} AS default_rate_pct"""

PORTFOLIO_KPIS = f"""
SELECT count(*) AS total_applications, {_DEFAULT_RATE}, {rounded_mean("income")} AS avg_income,
       {rounded_mean("loan_amount")} AS avg_loan_amount,
       if(count(*) > 0, count(*) FILTER (target = 1), NULL) AS total_defaults
FROM {_FACT}
"""

RISK_BY_EDUCATION = f"""
SELECT education, count(*) AS total_applications, {_DEFAULT_RATE}, {rounded_mean("loan_amount")} AS avg_loan_amount
FROM {_FACT} GROUP BY ALL HAVING education IS NOT NULL
"""

RISK_BY_OCCUPATION = f"""
SELECT occupation_type, count(*) AS total, {_DEFAULT_RATE}
FROM {_FACT} GROUP BY ALL HAVING occupation_type IS NOT NULL AND total > 100
ORDER BY default_rate_pct DESC NULLS FIRST, occupation_type LIMIT 15
"""

EDUCATION_OPTIONS = """
SELECT 0 AS option_no, 'All' AS education
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY education) AS INTEGER), education
FROM borrowers WHERE education IS NOT NULL GROUP BY education
"""

LOAN_DISTRIBUTION = f"""
SELECT loan_amount, target, income, occupation_type, years_employed, gender, education
FROM {_COHORT_FACT} WHERE loan_amount IS NOT NULL
"""


def _build_histogram_sql(
    source_sql: str, value_col: str, bins: int, count_col: str, series: str = ""
) -> str:
    def build_edge_sql(edge_index: str) -> str:
        scaled = f"(lo * {bins} + {edge_index} * (hi - lo))"
        cents = f"sign({scaled}) * ((2 * abs({scaled}) + {bins}) // {2 * bins})"
        return f"CAST(CAST({cents} AS DECIMAL(30,0)) * 0.01 AS DECIMAL(15,2))"

    bin_no = f"if(lo = hi, 1, least({bins}, 1 + {bins} * (x - lo) // (hi - lo)))"
    return f"""
    WITH cents AS (SELECT {series} CAST(CAST({value_col} AS DECIMAL(30,2)) * 100 AS HUGEINT) AS x
                   FROM ({source_sql}) WHERE {value_col} IS NOT NULL),
         bounds AS (SELECT *, min(x) OVER () AS lo, max(x) OVER () AS hi FROM cents),
         binned AS (SELECT *, CAST({bin_no} AS INTEGER) AS bin_no FROM bounds)
    SELECT {series} bin_no, {build_edge_sql("(bin_no - 1)")} AS bin_low, {build_edge_sql("bin_no")} AS bin_high,
           count(*) AS {count_col}
    FROM binned GROUP BY ALL
    """


LOAN_AMOUNT_HISTOGRAM = _build_histogram_sql(
    LOAN_DISTRIBUTION, "loan_amount", 60, "applications", series="target,"
)

CREDIT_EXPOSURE_BY_TYPE = f"""
SELECT credit_type, credit_active, count(*) AS records, count(DISTINCT borrower_id) AS borrowers,
       {total("credit_amount")} AS total_credit_amount, {total("overdue_amount")} AS total_overdue_amount,
       {total("if(has_defaulted, credit_amount, 0)")} AS defaulter_credit_amount
FROM (SELECT *, borrower_id IN (SELECT borrower_id FROM loan_applications WHERE target = 1) AS has_defaulted
      FROM bureau_records)
GROUP BY ALL
"""

_FACT_WITH_QUARTILES = f"""(
SELECT *, row_number() OVER by_income AS income_position, CAST(ntile(4) OVER by_income AS INTEGER) AS quartile
FROM {_FACT} WINDOW by_income AS (ORDER BY income, application_id))
"""

INCOME_NTILE = f"""
SELECT income_position, application_id, income, quartile AS income_quartile FROM {_FACT_WITH_QUARTILES}
"""

INCOME_QUARTILE_RISK = f"""
SELECT quartile AS income_quartile, count(*) AS total_applications,
       sum(target) / count(target) AS default_rate,
       sum(total_credit_amount) / count(*) AS avg_credit_exposure,
       sum(total_overdue_amount) / count(*) AS avg_overdue_amount,
       sum(previous_loan_count) / count(*) AS avg_previous_loans
FROM {_FACT_WITH_QUARTILES} GROUP BY ALL
"""

INCOME_SEGMENTS = f"""
SELECT {list(QUARTILE_LABELS)}[quartile] AS income_quartile, count(*) AS total_applications, {_DEFAULT_RATE},
       {rounded_mean("total_credit_amount", 25)} AS avg_credit_exposure,
       {rounded_mean("total_overdue_amount", 25)} AS avg_overdue_amount,
       {rounded_mean("previous_loan_count")} AS avg_previous_loans
FROM {_FACT_WITH_QUARTILES} GROUP BY quartile
"""

RISK_RANKING = f"""
SELECT borrower_id, application_id, loan_amount, income, target, total_credit_amount, total_overdue_amount,
       CAST(rank() OVER by_arrears AS INTEGER) AS risk_rank
FROM {_FACT}
WINDOW by_arrears AS (PARTITION BY target ORDER BY total_overdue_amount DESC, total_credit_amount DESC)
QUALIFY risk_rank <= 10
"""

_LATENESS_WINDOW = """
by_lateness AS (
    PARTITION BY borrower_id
    ORDER BY days_late DESC NULLS FIRST, previous_loan_id, installment_amount, payment_amount)
"""
_BORROWER_AVG_DAYS_LATE = f"""(
SELECT borrower_id, avg(days_late) AS avg_days_late_per_borrower, {rounded_mean("days_late")} AS avg_days_late
FROM {_PAYMENTS} GROUP BY ALL)
"""

BORROWER_INSTALLMENTS = f"""
SELECT installment_id, * EXCLUDE (installment_id, avg_days_late)
FROM {_PAYMENTS} JOIN {_BORROWER_AVG_DAYS_LATE} USING (borrower_id)
"""

PAYMENT_BEHAVIOR = f"""
SELECT * EXCLUDE (installment_id), CAST(row_number() OVER by_lateness AS INTEGER) AS lateness_rank
FROM ({BORROWER_INSTALLMENTS}) WINDOW {_LATENESS_WINDOW} QUALIFY lateness_rank <= 5
"""

COHORT_MOST_DELAYED = f"""
SELECT p.* EXCLUDE (installment_id), avg_days_late,
       CAST(row_number() OVER by_lateness AS INTEGER) AS lateness_rank
FROM {_PAYMENTS} p JOIN {_COHORT_FACT} USING (borrower_id) JOIN {_BORROWER_AVG_DAYS_LATE} USING (borrower_id)
WINDOW {_LATENESS_WINDOW} QUALIFY lateness_rank <= 3
"""

COHORT_PAYMENT_BEHAVIOR = f"""
SELECT * FROM ({COHORT_MOST_DELAYED})
ORDER BY days_late DESC NULLS FIRST, borrower_id, lateness_rank LIMIT 500
"""

DAYS_LATE_HISTOGRAM = _build_histogram_sql(
    COHORT_MOST_DELAYED, "days_late", 50, "payments"
)


def leaderboard(borrower_means_sql: str) -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY avg_days_late DESC, m.borrower_id) AS INTEGER) AS place,
           CAST(m.borrower_id AS VARCHAR) AS borrower_id, avg_days_late
    FROM ({borrower_means_sql}) m QUALIFY place <= 20
    """


_APPLICANTS_WITH_PAYMENTS = f"""(
FROM {_BORROWER_AVG_DAYS_LATE} JOIN borrowers USING (borrower_id)
WHERE borrower_id IN (SELECT borrower_id FROM loan_applications))
"""

LATE_PAYER_LEADERBOARD = leaderboard(
    f"FROM {_APPLICANTS_WITH_PAYMENTS} WHERE income BETWEEN 0 AND 300000"
)

DEFAULT_RATE_BY_LATENESS = f"""
SELECT CASE WHEN worst IS NULL THEN 'no_history' WHEN worst <= 0 THEN 'never_late'
            WHEN worst <= 30 THEN '1_to_30' WHEN worst <= 90 THEN '31_to_90' ELSE 'over_90'
       END AS lateness_band,
       count(*) AS total_applications, count(*) FILTER (target = 1) AS total_defaults, {_DEFAULT_RATE}
FROM loan_applications
LEFT JOIN (SELECT borrower_id, max(days_late) AS worst FROM {_PAYMENTS} GROUP BY ALL) USING (borrower_id)
GROUP BY ALL
"""

# Join condition that matches row r to saved cohort filter c.
IS_IN_COHORT = """
r.income BETWEEN c.income_min AND c.income_max AND c.gender IN ('All', r.gender)
AND c.education IN ('All', r.education)
"""

COHORT_KPIS = f"""
SELECT cohort_id, count(application_id) AS total_applications, {_DEFAULT_RATE},
       {rounded_mean("income")} AS avg_income, {rounded_mean("loan_amount")} AS avg_loan_amount,
       count(*) FILTER (target = 1) AS total_defaults
FROM cohort_filters c LEFT JOIN ({FACT_WITH_GENDER}) r ON {IS_IN_COHORT} GROUP BY ALL
"""

COHORT_LEADERBOARDS = f"""
SELECT cohort_id, CAST(row_number() OVER by_mean AS INTEGER) AS place, borrower_id, avg_days_late
FROM cohort_filters c JOIN {_APPLICANTS_WITH_PAYMENTS} r ON {IS_IN_COHORT}
WINDOW by_mean AS (PARTITION BY cohort_id ORDER BY avg_days_late DESC, borrower_id) QUALIFY place <= 20
"""

_DELAYS = f"""(
SELECT *, CAST(trunc(days_entry_payment_value) AS BIGINT) - days_instalment AS delay
FROM (SELECT DISTINCT {PAYMENT_DEDUP_COLUMNS}, num_instalment, days_instalment FROM raw_payments)
WHERE sk_id_prev IS NOT NULL AND days_instalment IS NOT NULL AND abs(days_entry_payment_value) < 2147483648)
"""

TRUE_LATENESS = f"""
SELECT sk_id_prev AS previous_loan_id, count(*) AS payments, count(*) FILTER (delay > 0) AS late_payments,
       max(delay) AS max_delay, avg(delay) AS avg_delay
FROM {_DELAYS} GROUP BY ALL
"""

LATE_PAYMENT_TREND = f"""
SELECT CAST(floor(days_instalment / 30) AS INTEGER) AS month_no, count(*) AS payments,
       count(*) FILTER (delay > 0) AS late_payments, {percentage("CAST(delay > 0 AS INTEGER)")} AS late_pct,
       {rounded_mean("if(delay > 0, delay, NULL)")} AS avg_late_delay
FROM {_DELAYS} GROUP BY ALL
"""
