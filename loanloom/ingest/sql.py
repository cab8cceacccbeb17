"""Reference implementations of the ingest queries in DuckDB SQL."""

from loanloom.functions.sql import (
    day,
    exact_money,
    non_numeric_text,
    label,
    money,
    number,
    passes_checks,
    union_all,
)
from loanloom.schemas import TABLES, TableSpec


def _parse_columns_sql(*columns: str) -> str:
    return ", ".join(
        f"{number(name)} AS {name}_value, {non_numeric_text(name)} AS {name}_junk"
        for name in columns
    )


# Select lists that normalize raw rows so that duplicates compare equal.
BUREAU_DEDUP_COLUMNS = f"""
    sk_id_curr, {label("credit_active")} AS credit_active, {label("credit_type")} AS credit_type,
    {_parse_columns_sql("amt_credit_sum", "amt_credit_sum_overdue")}
"""
PAYMENT_DEDUP_COLUMNS = f"""sk_id_prev, {_parse_columns_sql("amt_instalment", "amt_payment", "days_entry_payment")}"""

IS_VALID_APPLICATION = """
(sk_id_curr IS NOT NULL AND code_gender IN ('M', 'F', 'XNA') AND amt_income_total >= 0 AND target IN (0, 1))
"""


def _clean_application_sql(*extra_dedup_columns: str) -> str:
    extra_columns_sql = "".join(f", {name}" for name in extra_dedup_columns)
    return f"""
    SELECT sk_id_curr, coalesce(code_gender, 'XNA') AS code_gender,
           {money("amt_income_total_value")} AS amt_income_total, coalesce(target, 0) AS target,
           days_employed, occupation_type, name_education_type, name_family_status {extra_columns_sql}
    FROM (SELECT DISTINCT sk_id_curr, {label("code_gender")} AS code_gender, {_parse_columns_sql("amt_income_total")},
                 target, days_employed, {label("occupation_type")} AS occupation_type,
                 {label("name_education_type")} AS name_education_type,
                 {label("name_family_status")} AS name_family_status {extra_columns_sql}
          FROM raw_applications)
    """


CLEAN_APPLICATION = _clean_application_sql()

CLEAN_BUREAU = f"""
SELECT sk_id_curr, coalesce(credit_active, 'UNKNOWN') AS credit_active,
       coalesce(credit_type, 'UNKNOWN') AS credit_type, {money("amt_credit_sum_value")} AS amt_credit_sum,
       {money("amt_credit_sum_overdue_value")} AS amt_credit_sum_overdue
FROM (SELECT DISTINCT {BUREAU_DEDUP_COLUMNS} FROM raw_bureau)
"""

CLEAN_PREVIOUS = f"""
SELECT sk_id_prev, sk_id_curr, {money("amt_credit_value")} AS amt_credit,
       coalesce(status, 'UNKNOWN') AS name_contract_status, coalesce(kind, 'UNKNOWN') AS name_contract_type
FROM (SELECT DISTINCT sk_id_prev, sk_id_curr, {_parse_columns_sql("amt_credit")},
             {label("name_contract_status")} AS status, {label("name_contract_type")} AS kind
      FROM raw_previous)
"""

CLEAN_INSTALLMENTS = f"""
SELECT sk_id_prev, {money("amt_instalment_value")} AS amt_instalment,
       {money("amt_payment_value")} AS amt_payment, {day("days_entry_payment_value")} AS days_entry_payment
FROM (SELECT DISTINCT {PAYMENT_DEDUP_COLUMNS} FROM raw_payments)
"""

# Borrower attributes from each valid application, with its recorded timestamp and delivery number.
BORROWER_RECORDS = f"""
SELECT sk_id_curr AS borrower_id, code_gender AS gender, amt_income_total AS income,
       name_education_type AS education, name_family_status AS family_status, recorded_at, delivery_no
FROM ({_clean_application_sql("recorded_at", "delivery_no")}) WHERE {IS_VALID_APPLICATION}
"""

DEDUPLICATED_BORROWERS = f"""
SELECT * EXCLUDE (recorded_at, delivery_no) FROM ({BORROWER_RECORDS})
QUALIFY row_number() OVER (PARTITION BY borrower_id ORDER BY gender, income, education, family_status) = 1
"""

LOAD_BORROWERS = f"""
SELECT * FROM ({DEDUPLICATED_BORROWERS}) WHERE borrower_id NOT IN (SELECT borrower_id FROM borrowers)
"""

LOAD_APPLICATIONS = f"""
SELECT (SELECT coalesce(max(application_id), 0) FROM loan_applications)
           + row_number() OVER (ORDER BY sk_id_curr, amt_income_total, target) AS application_id,
       sk_id_curr AS borrower_id, amt_income_total AS loan_amount, CAST(NULL AS DECIMAL(15,2)) AS annuity,
       CAST(NULL AS INTEGER) AS credit_term, target
FROM ({CLEAN_APPLICATION}) WHERE {IS_VALID_APPLICATION}
"""

IS_KNOWN_BORROWER = f"""
coalesce(sk_id_curr IN (SELECT borrower_id FROM borrowers UNION SELECT borrower_id FROM ({LOAD_BORROWERS})),
         false)
"""
IS_STORED_LOAN = (
    "coalesce(sk_id_prev IN (SELECT previous_loan_id FROM previous_loans), false)"
)

LOAD_PREVIOUS_LOANS = f"""
SELECT sk_id_prev AS previous_loan_id, sk_id_curr AS borrower_id, amt_credit AS loan_amount,
       name_contract_status AS contract_status, name_contract_type AS loan_type
FROM ({CLEAN_PREVIOUS}) WHERE NOT {IS_STORED_LOAN} AND {IS_KNOWN_BORROWER}
QUALIFY count(*) OVER (PARTITION BY sk_id_prev) = 1 AND sk_id_prev IS NOT NULL AND amt_credit IS NOT NULL
"""

IS_KNOWN_LOAN = f"""
({IS_STORED_LOAN} OR coalesce(sk_id_prev IN (SELECT previous_loan_id FROM ({LOAD_PREVIOUS_LOANS})), false))
"""

# The next three queries omit the serial id because its assignment order is nondeterministic.
LOADED_EMPLOYMENT = f"""
SELECT sk_id_curr AS borrower_id, if(days_employed < 0, 0, days_employed) AS years_employed,
       coalesce(occupation_type, 'UNKNOWN') AS occupation_type
FROM ({CLEAN_APPLICATION}) WHERE {IS_VALID_APPLICATION}
QUALIFY row_number() OVER (
    PARTITION BY sk_id_curr ORDER BY years_employed, coalesce(occupation_type, 'UNKNOWN')) = 1
"""

LOADED_BUREAU_RECORDS = f"""
SELECT sk_id_curr AS borrower_id, credit_active, credit_type, amt_credit_sum AS credit_amount,
       amt_credit_sum_overdue AS overdue_amount
FROM ({CLEAN_BUREAU}) WHERE {IS_KNOWN_BORROWER} AND amt_credit_sum + amt_credit_sum_overdue IS NOT NULL
"""

LOADED_PAYMENTS = f"""
SELECT sk_id_prev AS previous_loan_id, amt_instalment AS installment_amount, amt_payment AS payment_amount,
       days_entry_payment AS days_late
FROM ({CLEAN_INSTALLMENTS})
WHERE {IS_KNOWN_LOAN} AND amt_instalment + amt_payment + days_entry_payment IS NOT NULL
"""

# Table name -> a load's incoming rows, without serial ids.
INCOMING_ROWS = {
    "borrowers": LOAD_BORROWERS,
    "employment": LOADED_EMPLOYMENT,
    "loan_applications": f"SELECT * EXCLUDE (application_id) FROM ({LOAD_APPLICATIONS})",
    "bureau_records": LOADED_BUREAU_RECORDS,
    "previous_loans": LOAD_PREVIOUS_LOANS,
    "installments": LOADED_PAYMENTS,
}

INGEST_IDEMPOTENT_RELOAD = union_all(*(f"""
        WITH offered AS ({incoming_sql}),
             added AS (FROM offered EXCEPT ALL SELECT {", ".join(TABLES[table].content_columns)} FROM {table})
        SELECT '{table}' AS table_name, (SELECT count(*) FROM offered) AS rows_offered,
               count(*) AS added_first, CAST(0 AS BIGINT) AS added_second,
               count(*) + (SELECT count(*) FROM {table}) AS rows_after
        FROM added
        """ for table, incoming_sql in INCOMING_ROWS.items()))

ENFORCE_CONSTRAINTS = f"""
WITH cleaned AS ({_clean_application_sql("delivery_no")}),
verdicts AS (
    SELECT delivery_no, count(*) AS rows_offered,
           count(*) FILTER (sk_id_curr IS NULL) AS null_keys,
           count(*) FILTER (code_gender NOT IN ('M', 'F', 'XNA')) AS bad_genders,
           count(*) FILTER (amt_income_total IS NULL OR amt_income_total < 0) AS bad_incomes,
           count(*) FILTER (target NOT IN (0, 1)) AS bad_targets,
           null_keys + bad_genders + bad_incomes + bad_targets = 0 AS accepted
    FROM cleaned GROUP BY delivery_no),
first_seen AS (
    SELECT min(delivery_no) AS delivery_no FROM cleaned JOIN verdicts USING (delivery_no)
    WHERE accepted AND sk_id_curr NOT IN (SELECT borrower_id FROM borrowers) GROUP BY sk_id_curr)
SELECT *, (SELECT count(*) FROM first_seen f WHERE f.delivery_no = v.delivery_no) AS borrowers_added
FROM verdicts v
"""

UPSERT_BORROWERS = f"""
WITH winners AS (
    SELECT * EXCLUDE (recorded_at, delivery_no) FROM ({BORROWER_RECORDS})
    QUALIFY row_number() OVER (
        PARTITION BY borrower_id
        ORDER BY recorded_at DESC NULLS LAST, delivery_no DESC, gender, income, education, family_status
    ) = 1),
changed AS (FROM winners EXCEPT FROM borrowers)
SELECT *, if(borrower_id IN (SELECT borrower_id FROM borrowers), 'updated', 'inserted') AS change_type
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM borrowers WHERE borrower_id NOT IN (SELECT borrower_id FROM changed)
"""

APPLICATIONS_CORRECTED = f"""
SELECT DISTINCT sk_id_curr AS borrower_id,
       CASE WHEN exact_income >= 0 THEN TRY_CAST(exact_income AS DECIMAL(15,2)) END AS income,
       CASE WHEN exact_credit >= 0 THEN TRY_CAST(exact_credit AS DECIMAL(15,2)) END AS loan_amount,
       CASE WHEN days_employed <= 0 THEN CAST(-CAST(days_employed AS BIGINT) // 365 AS INTEGER) END
           AS years_employed,
       target
FROM (SELECT sk_id_curr, coalesce({label("code_gender")}, 'XNA') AS code_gender, days_employed,
             {exact_money("amt_income_total")} AS exact_income, {exact_money("amt_credit")} AS exact_credit,
             {money(number("amt_income_total"))} AS amt_income_total, coalesce(target, 0) AS target
      FROM raw_applications)
WHERE {IS_VALID_APPLICATION}
"""


def _import_status_sql(spec: TableSpec) -> str:
    columns = ", ".join(spec.schema.names)
    parent = spec.parent
    valid_parent_ids_sql = (
        parent
        and f"SELECT row_id FROM ({_import_status_sql(parent)}) WHERE fate = 'adopted'"
    )
    return f"""
    SELECT table_name, {spec.key} AS row_id, CAST({parent.key if parent else "NULL"} AS BIGINT) AS parent_id,
           CASE WHEN row_number() OVER (PARTITION BY {columns}) > 1 THEN 'repeat'
                WHEN {spec.key} IS NULL THEN 'null_key'
                WHEN count(*) OVER (PARTITION BY {spec.key}) > count(*) OVER (PARTITION BY {columns})
                    THEN 'shared_key'
                WHEN NOT ({passes_checks(spec)}) THEN 'bad_value'
                WHEN {f"{parent.key} IN ({valid_parent_ids_sql})" if parent else "true"} THEN 'adopted'
                ELSE 'no_parent' END AS fate
    FROM imported_rows WHERE table_name = '{spec.name}'
    """


ADOPT_WAREHOUSE = union_all(*map(_import_status_sql, TABLES.values()))
