"""Reference implementations of the mart queries in DuckDB SQL."""

from loanloom.functions.sql import total, union_all
from loanloom.ingest.sql import LOAD_APPLICATIONS, LOADED_BUREAU_RECORDS, INCOMING_ROWS
from loanloom.marts.star import FACT_COLUMNS, MEASURES

STG_BORROWERS = "SELECT * FROM borrowers"
STG_EMPLOYMENT = "SELECT * EXCLUDE (employment_id) FROM employment"
STG_LOAN_APPLICATIONS = "SELECT * EXCLUDE (annuity, credit_term) FROM loan_applications"
STG_BUREAU_RECORDS = "SELECT * FROM bureau_records"
STG_PREVIOUS_LOANS = "SELECT * FROM previous_loans"
STG_INSTALLMENTS = "SELECT * FROM installments"

DIM_BORROWERS = (
    "SELECT borrower_id, gender, education, family_status, income FROM borrowers"
)
DIM_EMPLOYMENT = "SELECT borrower_id, occupation_type, years_employed FROM employment"

DIM_CREDIT_PROFILE = """
SELECT borrower_id, count(*) AS total_bureau_records,
       CAST(sum(credit_amount) AS DECIMAL(25,2)) AS total_credit_amount,
       CAST(sum(overdue_amount) AS DECIMAL(25,2)) AS total_overdue_amount,
       count(*) FILTER (credit_active = 'Active') AS active_credit_count
FROM bureau_records GROUP BY ALL
"""

DIM_PREVIOUS_LOAN_SUMMARY = """
SELECT borrower_id, count(*) AS previous_loan_count,
       sum(loan_amount) / count(loan_amount) AS avg_previous_loan_amount,
       CAST(sum(loan_amount) AS DECIMAL(25,2)) AS total_previous_loan_amount
FROM previous_loans GROUP BY ALL
"""

_FACT_COLUMNS = ", ".join(
    f"coalesce({name}, 0) AS {name}" if name in MEASURES else name
    for name in FACT_COLUMNS
)

FACT_LOAN_APPLICATIONS = f"""
SELECT {_FACT_COLUMNS}
FROM loan_applications
LEFT JOIN borrowers USING (borrower_id)
LEFT JOIN employment USING (borrower_id)
LEFT JOIN ({DIM_CREDIT_PROFILE}) USING (borrower_id)
LEFT JOIN ({DIM_PREVIOUS_LOAN_SUMMARY}) USING (borrower_id)
"""

DIM_PAYMENT_PROFILE = f"""
SELECT borrower_id, count(DISTINCT previous_loan_id) AS loans, count(*) AS payments,
       count(*) FILTER (days_late > 0) AS late_payments,
       count(*) FILTER (payment_amount < installment_amount) AS short_payments,
       {total("installment_amount")} AS total_due, {total("payment_amount")} AS total_paid,
       max(days_late) AS max_days_late, avg(days_late) AS avg_days_late
FROM installments JOIN previous_loans USING (previous_loan_id) GROUP BY ALL
"""

# Model name -> (SQL, column count, first column).
_MODELS = {
    "stg_borrowers": (STG_BORROWERS, 5, "borrower_id"),
    "stg_employment": (STG_EMPLOYMENT, 3, "borrower_id"),
    "stg_loan_applications": (STG_LOAN_APPLICATIONS, 4, "application_id"),
    "stg_bureau_records": (STG_BUREAU_RECORDS, 6, "bureau_id"),
    "stg_previous_loans": (STG_PREVIOUS_LOANS, 5, "previous_loan_id"),
    "stg_installments": (STG_INSTALLMENTS, 5, "installment_id"),
    "dim_borrowers": (DIM_BORROWERS, 5, "borrower_id"),
    "dim_employment": (DIM_EMPLOYMENT, 3, "borrower_id"),
    "dim_credit_profile": (DIM_CREDIT_PROFILE, 5, "borrower_id"),
    "dim_previous_loan_summary": (DIM_PREVIOUS_LOAN_SUMMARY, 4, "borrower_id"),
    "fact_loan_applications": (FACT_LOAN_APPLICATIONS, 16, "application_id"),
}

# Mart name -> (SQL, key column).
MARTS = {
    name: (sql, key)
    for name, (sql, _, key) in _MODELS.items()
    if not name.startswith("stg_")
}

BUILD_MARTS = union_all(*(f"""
        SELECT '{name}' AS model_name, '{"table" if name in MARTS else "view"}' AS kind,
               {column_count} AS column_count, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys
        FROM ({sql})
        """ for name, (sql, column_count, key) in _MODELS.items()))


def build_post_load_query(query: str) -> str:
    """Wrap ``query`` in CTEs so that it runs as if the raw tables had already been loaded."""
    new_rows = {**INCOMING_ROWS, "loan_applications": LOAD_APPLICATIONS}
    union_ctes = ", ".join(
        f"grown_{t} AS (FROM {t} UNION ALL BY NAME FROM ({sql}))"
        for t, sql in new_rows.items()
    )
    alias_ctes = ", ".join(f"{table} AS (FROM grown_{table})" for table in new_rows)
    return (
        f"WITH {union_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"
    )


MERGE_CREDIT_PROFILE = f"""
SELECT *, CASE WHEN borrower_id NOT IN (SELECT borrower_id FROM bureau_records) THEN 'inserted'
               WHEN borrower_id IN (SELECT borrower_id FROM ({LOADED_BUREAU_RECORDS})) THEN 'updated'
               ELSE 'unchanged' END AS change_type
FROM ({build_post_load_query(DIM_CREDIT_PROFILE)})
"""

_AFFECTED_BORROWERS = union_all(
    *(
        f"SELECT borrower_id FROM ({sql})"
        for table, sql in INCOMING_ROWS.items()
        if table != "installments"
    )
)

MERGE_FACT_CHANGES = f"""
SELECT * FROM ({build_post_load_query(FACT_LOAN_APPLICATIONS)}) WHERE borrower_id IN ({_AFFECTED_BORROWERS})
"""

CLUSTERED_PAYMENT_LAYOUT = f"""
SELECT previous_loan_id, borrower_id, count(installment_id) AS payments,
       {total("installment_amount")} AS total_due, {total("payment_amount")} AS total_paid
FROM previous_loans LEFT JOIN installments USING (previous_loan_id) GROUP BY ALL
"""

CLUSTERED_FACT_LAYOUT = f"""
SELECT application_id, borrower_id, income, loan_amount, occupation_type, total_overdue_amount
FROM ({FACT_LOAN_APPLICATIONS}) WHERE target = 1 AND income BETWEEN 0 AND 300000
"""
