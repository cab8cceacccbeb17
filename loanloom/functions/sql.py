"""Building blocks of the plain SQL that restates each query for DuckDB.

Every package has a ``sql`` module with the simplest statement of what its queries return. The jobs never
run this SQL; the tests compare the two.
"""

from loanloom.functions.parsing import MISSING_TOKENS
from loanloom.schemas import TableSpec

_TOKEN_LIST = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_NUMBER = r" *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *"


def label(text: str) -> str:
    """The text, or null if it is missing."""
    return f"(CASE WHEN {text} NOT IN ({_TOKEN_LIST}) THEN {text} END)"


def number(text: str) -> str:
    """The text's value if it is a number."""
    return f"(CASE WHEN regexp_full_match({text}, '{_NUMBER}') THEN TRY_CAST(trim({text}) AS DOUBLE) END)"


def non_numeric_text(text: str) -> str:
    """The text if it is neither missing nor a number."""
    return f"(CASE WHEN {number(text)} IS NULL THEN {label(text)} END)"


def money(value: str) -> str:
    """A parsed amount as the loader stores it."""
    narrowed = f"CAST(CAST(coalesce({value}, 0) AS FLOAT) AS DOUBLE)"
    cents = f"CAST(sign({narrowed}) * floor(abs({narrowed}) * 100 + 0.5) AS BIGINT)"
    return f"(CASE WHEN abs(coalesce({value}, 0)) < 1e13 THEN CAST({cents} * 0.01 AS DECIMAL(15,2)) END)"


def day(value: str) -> str:
    """A parsed day as the loader stores it."""
    filled = f"coalesce({value}, 0)"
    return f"(CASE WHEN abs({filled}) < 2147483648 THEN CAST(trunc({filled}) AS INTEGER) END)"


def exact_money(text: str) -> str:
    """The amount as written, rounded to cents."""
    return f"(CASE WHEN abs({number(text)}) < 1e13 THEN TRY_CAST(trim({text}) AS DECIMAL(16,2)) END)"


def total(amount: str) -> str:
    """An exact sum that is 0 without values."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(25,2))"


def rounded_ratio(dividend: str, divisor: str, precision: int = 15) -> str:
    """A quotient rounded to two places in integer arithmetic, as DuckDB divides decimals inexactly."""
    cents = f"CAST(({dividend}) * 100 AS HUGEINT)"
    rounded = (
        f"sign({cents}) * ((2 * abs({cents}) + {divisor}) // nullif(2 * {divisor}, 0))"
    )
    return f"CAST(CAST({rounded} AS DECIMAL(30,0)) * 0.01 AS DECIMAL({precision},2))"


def rounded_mean(value: str, precision: int = 15) -> str:
    return rounded_ratio(f"sum({value})", f"count({value})", precision)


def percentage(flag: str) -> str:
    return rounded_ratio(f"100 * sum({flag})", f"count({flag})")


def union_all(*selects: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({select})" for select in selects)


def passes_checks(spec: TableSpec) -> str:
    return " AND ".join(
        ["true", *(f"coalesce({check.predicate}, true)" for check in spec.checks)]
    )
