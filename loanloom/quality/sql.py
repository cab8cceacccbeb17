"""Reference implementations of the data quality queries in DuckDB SQL."""

from loanloom.functions.sql import (
    exact_money,
    non_numeric_text,
    label,
    money,
    number,
    total,
    union_all,
)
from loanloom.ingest import sql as ingest
from loanloom.marts.sql import FACT_LOAN_APPLICATIONS, MARTS
from loanloom.schemas import RAW_LAYOUTS, TABLES, RawColumnType, RawColumn, TableSpec


def _duplicate_keys_sql(table: str, source_sql: str, key: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, {key} AS key_value, count(*) AS occurrences
    FROM ({source_sql}) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
    """


def _null_rows_sql(source_sql: str, column: str) -> str:
    return f"FROM ({source_sql}) WHERE {column} IS NULL"


def _data_test_sql(model: str, column: str, kind: str, violations_sql: str) -> str:
    return f"""
    SELECT '{model}' AS model_name, '{column}' AS column_name, '{kind}' AS test_name,
           count(*) AS failures, count(*) = 0 AS passed
    FROM ({violations_sql})
    """


QUALITY_REPORT = union_all(
    *(
        _data_test_sql(name, key, "unique", _duplicate_keys_sql(name, sql, key))
        for name, (sql, key) in MARTS.items()
    ),
    *(
        _data_test_sql(name, key, "not_null", _null_rows_sql(sql, key))
        for name, (sql, key) in MARTS.items()
    ),
    _data_test_sql(
        "fact_loan_applications",
        "borrower_id",
        "not_null",
        _null_rows_sql(FACT_LOAN_APPLICATIONS, "borrower_id"),
    ),
    _data_test_sql(
        "fact_loan_applications",
        "borrower_id",
        "relationships",
        f"FROM ({FACT_LOAN_APPLICATIONS}) WHERE borrower_id NOT IN (SELECT borrower_id FROM borrowers)",
    ),
)


def _constraint_violations_sql(spec: TableSpec) -> dict[str, str]:
    """Map each constraint name to a query that selects its violations."""
    source_sql = f"FROM {spec.name}"
    queries = {
        f"{spec.key}_not_null": _null_rows_sql(source_sql, spec.key),
        f"{spec.key}_unique": _duplicate_keys_sql(spec.name, source_sql, spec.key),
        **{
            check.name: f"{source_sql} WHERE NOT ({check.predicate})"
            for check in spec.checks
        },
    }
    if spec.parent:
        key = spec.parent.key
        orphans_sql = f"{source_sql} ANTI JOIN {spec.parent.name} USING ({key}) WHERE {key} IS NOT NULL"
        queries |= {
            f"{key}_not_null": _null_rows_sql(source_sql, key),
            f"{key}_has_parent": orphans_sql,
        }
    return queries


WAREHOUSE_CONSTRAINTS = union_all(
    *(
        f"""
        SELECT '{table}' AS table_name, '{constraint}' AS constraint_name, count(*) AS failures,
               count(*) = 0 AS passed
        FROM ({violations_sql})
        """
        for table, spec in TABLES.items()
        for constraint, violations_sql in _constraint_violations_sql(spec).items()
    )
)

CHECK_UNIQUE = union_all(
    *(_duplicate_keys_sql(name, sql, key) for name, (sql, key) in MARTS.items()),
    _duplicate_keys_sql("raw_applications", "FROM raw_applications", "sk_id_curr"),
    _duplicate_keys_sql("raw_previous", "FROM raw_previous", "sk_id_prev"),
)

CHECK_NOT_NULL = union_all(
    *(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, delivery_no,
               CAST(recorded_at AS DATE) AS recorded_on
        FROM {table} WHERE {column} IS NULL
        """
        for table, column in (
            ("raw_applications", "sk_id_curr"),
            ("raw_bureau", "sk_id_curr"),
            ("raw_previous", "sk_id_curr"),
            ("raw_previous", "sk_id_prev"),
            ("raw_payments", "sk_id_prev"),
        )
    )
)

ALL_BORROWER_IDS = "SELECT borrower_id AS id FROM borrowers UNION SELECT sk_id_curr FROM raw_applications"
_ALL_LOAN_IDS = "SELECT previous_loan_id AS id FROM previous_loans UNION SELECT sk_id_prev FROM raw_previous"

CHECK_RELATIONSHIP = union_all(
    *(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value,
               count(*) AS child_rows
        FROM {table} ANTI JOIN ({parent_ids_sql}) ON id = {column} WHERE {column} IS NOT NULL GROUP BY {column}
        """
        for table, column, parent_ids_sql in (
            ("raw_bureau", "sk_id_curr", ALL_BORROWER_IDS),
            ("raw_previous", "sk_id_curr", ALL_BORROWER_IDS),
            ("raw_payments", "sk_id_prev", _ALL_LOAN_IDS),
        )
    )
)

CHECK_DOMAIN = union_all(
    *(
        f"""
        SELECT sk_id_curr, '{rule}' AS rule_name, CAST({column} AS VARCHAR) AS bad_value
        FROM ({ingest.CLEAN_APPLICATION}) WHERE {column} {violation_condition}
        """
        for rule, column, violation_condition in (
            ("gender_in_list", "code_gender", "NOT IN ('M', 'F', 'XNA')"),
            ("income_not_negative", "amt_income_total", "< 0"),
            ("loan_amount_not_negative", "amt_income_total", "< 0"),
            ("target_in_list", "target", "NOT IN (0, 1)"),
        )
    )
)


def _column_profile_sql(table: str, column: RawColumn) -> str:
    text = f"CAST({column.name} AS VARCHAR)"
    limit = "2147483648" if column.kind is RawColumnType.DAY else "1e13"
    return f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS total_rows,
           count(*) - count({label(text)}) AS missing_values,
           count({non_numeric_text(text)}) FILTER ({column.is_numeric_text}) AS junk_values,
           count(*) FILTER ({column.is_numeric_text} AND abs({number(text)}) >= {limit}) AS oversize_values,
           count(DISTINCT {label(text)}) AS distinct_values
    FROM {table}
    """


RAW_VALUE_PROFILE = union_all(
    *(
        _column_profile_sql(table, column)
        for table, layout in RAW_LAYOUTS.items()
        for column in layout.columns
    )
)

MONEY_PRECISION_AUDIT = union_all(*(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(drift) AS numbers,
               count(*) FILTER (drift <> 0) AS changed, {total("drift")} AS net_drift,
               CAST(coalesce(max(abs(drift)), 0) AS DECIMAL(15,2)) AS max_drift
        FROM (SELECT {money(number(column))} - {exact_money(column)} AS drift FROM {table})
        """ for table, layout in RAW_LAYOUTS.items() for column in layout.amounts))


def _load_outcomes_sql(
    table: str,
    cleaned_sql: str,
    loaded_sql: str,
    has_parent: str = "true",
    is_stored: str = "false",
) -> str:
    return f"""
    SELECT '{table}' AS source_table, rows_read, rows_read - kept AS repeats, already_stored, orphans,
           kept - already_stored - orphans - loaded AS quarantined, loaded
    FROM (SELECT (SELECT count(*) FROM {table}) AS rows_read, (SELECT count(*) FROM ({loaded_sql})) AS loaded,
                 count(*) AS kept, count(*) FILTER (is_stored) AS already_stored,
                 count(*) FILTER (NOT is_stored AND NOT has_parent) AS orphans
          FROM (SELECT {is_stored} AS is_stored, {has_parent} AS has_parent FROM ({cleaned_sql})))
    """


LOAD_RECONCILIATION = union_all(
    _load_outcomes_sql(
        "raw_applications", ingest.CLEAN_APPLICATION, ingest.LOAD_APPLICATIONS
    ),
    _load_outcomes_sql(
        "raw_bureau",
        ingest.CLEAN_BUREAU,
        ingest.LOADED_BUREAU_RECORDS,
        ingest.IS_KNOWN_BORROWER,
    ),
    _load_outcomes_sql(
        "raw_previous",
        ingest.CLEAN_PREVIOUS,
        ingest.LOAD_PREVIOUS_LOANS,
        ingest.IS_KNOWN_BORROWER,
        ingest.IS_STORED_LOAN,
    ),
    _load_outcomes_sql(
        "raw_payments",
        ingest.CLEAN_INSTALLMENTS,
        ingest.LOADED_PAYMENTS,
        ingest.IS_KNOWN_LOAN,
    ),
)

COLLAPSED_RECORDS_AUDIT = f"""
SELECT sk_id_curr AS borrower_id, CAST(sum(lost) AS BIGINT) AS lost_records,
       {total("lost * " + money("amt_credit_sum_value"))} AS lost_credit_amount,
       {total("lost * " + money("amt_credit_sum_overdue_value"))} AS lost_overdue_amount
FROM (SELECT {ingest.BUREAU_DEDUP_COLUMNS}, count(DISTINCT sk_id_bureau) - 1 AS lost
      FROM raw_bureau GROUP BY ALL)
WHERE sk_id_curr IS NOT NULL AND lost > 0 GROUP BY sk_id_curr
"""

_DOUBLE_LOADED_BORROWER_FILTER = """borrower_id IN (
    SELECT borrower_id FROM employment
    GROUP BY borrower_id, years_employed, occupation_type HAVING count(*) > 1)
"""
_DOUBLE_LOADED_LOAN_FILTER = f"previous_loan_id IN (SELECT previous_loan_id FROM previous_loans WHERE {_DOUBLE_LOADED_BORROWER_FILTER})"

REPAIR_DOUBLE_LOAD = union_all(*(f"""
        SELECT '{table}' AS table_name, {spec.key} AS removed_id,
               min({spec.key}) OVER (PARTITION BY {", ".join(spec.content_columns)}) AS kept_id
        FROM {table} WHERE {_DOUBLE_LOADED_LOAN_FILTER if table == "installments" else _DOUBLE_LOADED_BORROWER_FILTER}
        QUALIFY removed_id > kept_id
        """ for table, spec in TABLES.items() if spec.serial))
