"""Reference implementations of the source queries in plain DuckDB SQL."""

from loanloom.functions.sql import label, passes_checks, total, union_all
from loanloom.ingest.loader import CONTROL_COLUMNS
from loanloom.marts.sql import build_post_load_query
from loanloom.schemas import RAW_APPLICATIONS, TABLES

_COLUMNS = RAW_APPLICATIONS.loaded_schema.names
_VALUES = ", ".join(
    label(f"l.fields[list_position(h.fields, '{name.upper()}')]") + f" AS {name}"
    for name in _COLUMNS
)

CSV_SCAN = f"""
WITH split AS (
    SELECT *, [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM application_lines)
SELECT file_id, {_VALUES}
FROM split l JOIN split h USING (file_id)
WHERE h.line_no = 1 AND list_has_all(h.fields, {[name.upper() for name in _COLUMNS]})
  AND l.line_no > 1 AND trim(l.line_text, ' ') <> ''
"""

DATABASE_ROUND_TRIP = """
SELECT * REPLACE (CAST(NULL AS DECIMAL(15,2)) AS annuity, CAST(NULL AS INTEGER) AS credit_term)
FROM loan_applications
"""


def _build_valid_rows_sql(table: str) -> str:
    """Build a subquery for the rows of ``table`` that satisfy all check and foreign key constraints."""
    spec, parent = TABLES[table], TABLES[table].parent
    has_parent = (
        f"{parent.key} IN (SELECT {parent.key} FROM {_build_valid_rows_sql(parent.name)})"
        if parent
        else "true"
    )
    return f"(SELECT * FROM {table} WHERE {passes_checks(spec)} AND {has_parent})"


_MIGRATION_PROJECTIONS = {
    "borrowers": """
        borrower_id AS row_id, NULL AS parent_id, gender AS text_1, education AS text_2,
        family_status AS text_3, income AS amount_1, NULL AS amount_2, NULL AS number_1, NULL AS number_2
    """,
    "employment": "employment_id, borrower_id, occupation_type, NULL, NULL, NULL, NULL, years_employed, NULL",
    "loan_applications": """
        application_id, borrower_id, NULL, NULL, NULL, loan_amount, annuity, credit_term, target
    """,
    "bureau_records": """
        bureau_id, borrower_id, credit_active, credit_type, NULL, credit_amount, overdue_amount, NULL, NULL
    """,
    "previous_loans": """
        previous_loan_id, borrower_id, contract_status, loan_type, NULL, loan_amount, NULL, NULL, NULL
    """,
    "installments": """
        installment_id, previous_loan_id, NULL, NULL, NULL, installment_amount, payment_amount,
        days_late, NULL
    """,
}

DATABASE_MIGRATION = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {columns} FROM {_build_valid_rows_sql(table)}"
    for table, columns in _MIGRATION_PROJECTIONS.items()
)

_EXPORTED = union_all(
    *(
        f"SELECT '{table}' AS table_name, count(*) AS n, {total(column)} AS total FROM {_build_valid_rows_sql(table)}"
        for table, column in CONTROL_COLUMNS.items()
    )
)

DATABASE_APPEND = f"""
SELECT table_name, stored.n AS added_first, loaded.n - stored.n AS added_second,
       CAST(0 AS BIGINT) AS added_third, loaded.n AS rows_after, loaded.total AS control_total
FROM ({_EXPORTED}) stored JOIN ({build_post_load_query(_EXPORTED)}) loaded USING (table_name)
"""
