"""Small synthetic tables for testing queries against edge cases.

They cover nulls, ties, duplicates, orphan records, skewed keys, extreme amounts and raw numeric formats.
"""

import random
from collections.abc import Callable
from datetime import datetime, timedelta

from loanloom.schemas import RAW_APPLICATIONS, TABLES

BORROWER_IDS = [-5, 0, *range(1, 70), 2**40, 2**40 + 5]
LOAN_IDS = [-1, *range(100, 190), 2**41]
NEW_BORROWER_IDS = [None, *range(500, 540)]
NEW_LOAN_IDS = [None, *range(900, 1100)]

LARGEST_AMOUNT = "9999999999999.99"
LABELS = [
    *(None, "All", "", " ", "NA", "na", "a,b", 'say "hi"', "two\nlines", "back\\slash"),
    *(
        "\N{LATIN CAPITAL LETTER E WITH ACUTE}",
        "E\N{COMBINING ACUTE ACCENT}",
        "😀",
        "ｚ",
    ),
]
INCOMES = [
    None,
    0,
    0,
    0,
    9999.99,
    10_000,
    150_000,
    150_000,
    150_000,
    300_000,
    300_000.01,
    LARGEST_AMOUNT,
]
AMOUNTS = [None, 0, 0, 0.01, -0.01, 100, 100, 2500.55, -730.25, LARGEST_AMOUNT]
DAYS = [None, 0, 1, 30, 31, 90, 91, -1, -3, -2900, 2**31 - 1, -(2**31)]
TIMES = [None, *(datetime(2025, 3, 3) + timedelta(hours=84 * n) for n in range(-1, 12))]
NUMERIC_STRINGS = [
    *(
        "1250",
        "1250.0",
        "+1250.",
        " 12500e-1 ",
        "1234567.89",
        "16777217",
        "0.125",
        "-0.125",
        ".005",
        "-3.9",
    ),
    *(
        "0",
        "-0",
        "0.0",
        "-0.001",
        "1e-30",
        "2147483647.9",
        "-2147483648",
        "9999999999999.996",
        "1e13",
    ),
    *("inf", "-Infinity", "4e40", None, "", "NA", "nan"),
    *("NAN", "12d", "1,250.00", " ", "1250\n", "\t7", "１２"),
]

COHORT_FILTERS = [
    (1, "All", "All", 0, 300_000),
    (2, "All", "All", 0, 300_000),
    (3, "F", "All", 150_000, 150_000),
    (4, "All", "Degree", 0, 0),
    (5, "M", "School", 9_999, 10_001),
    (6, "All", "Nobody's", 0, 500_000),
    (7, "All", "All", 300_000, 0),
    (8, "All", "All", -(2**31), 2**31 - 1),
]

_HEADER = ",".join(RAW_APPLICATIONS.loaded_schema.names).upper()
_LINES = [
    *("", "  ", "\t", ",", "#NA,M"),
    '1,"F"," 12 ","NA",,"a,""b""",c\\,"",x,y',
    '2,M,1,0,-5,"""",null,None ',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every known table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    stored_tables = _generate_stored_tables(rng)
    return {
        **stored_tables,
        **_generate_raw_tables(rng),
        "imported_rows": _generate_imported_rows(rng, stored_tables),
        "application_lines": _build_application_lines(),
        "cohort_filters": COHORT_FILTERS,
    }


class _RandomDataGenerator(random.Random):
    def key(self, ids: list, hot_key: int) -> int | None:
        """Return ``hot_key`` a third of the time to simulate skew, otherwise a random value from ``ids``."""
        return hot_key if self.random() < 1 / 3 else self.choice(ids)

    def amount(self) -> object:
        return (
            self.choice(AMOUNTS) if self.random() < 0.7 else self.randrange(10**7) / 100
        )

    def number(self) -> str | None:
        return self.choice(
            NUMERIC_STRINGS if self.random() < 0.6 else ["1250", "90000.5", "0"]
        )

    def label(self, *common_labels: str) -> str | None:
        return self.choice(common_labels if self.random() < 0.75 else LABELS)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def stored(self, count: int, make_row: Callable[[], tuple]) -> list[tuple]:
        """Generate ``count`` rows plus some duplicates, and give each a unique surrogate key."""
        rows = self.with_copies([make_row() for _ in range(count)])
        ids = self.sample(range(2**33, 2**33 + 3 * len(rows)), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    def delivered(self, rows: list[tuple]) -> list[tuple]:
        """Add a delivery number and timestamp to each row, with duplicates within and across deliveries."""
        delivered_rows = [
            (*row, self.randint(1, 8), self.choice(TIMES))
            for row in self.with_copies(rows)
        ]
        return self.with_copies(delivered_rows)


def _generate_stored_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_borrower(borrower_id: int) -> tuple:
        gender = rng.choice(["M", "F", "XNA", None, "All"])
        return (
            borrower_id,
            gender,
            rng.choice(INCOMES),
            rng.label("Degree", "School"),
            rng.label("Single"),
        )

    def make_employment() -> tuple:
        borrower_id = rng.key(BORROWER_IDS[::2], rng.choice([2, 2, 3]))
        return borrower_id, rng.choice([None, 0, 3]), rng.label("Baker", "UNKNOWN")

    def make_application() -> tuple:
        borrower_id = rng.key(BORROWER_IDS, rng.choice([2, 3]))
        return (
            borrower_id,
            rng.amount(),
            None,
            rng.choice([None, 12]),
            rng.choice([0, 0, 1, None]),
        )

    def make_bureau_record() -> tuple:
        labels = rng.label("Active", "active"), rng.label("Card")
        return rng.key(BORROWER_IDS[:12], 3), *labels, rng.amount(), rng.amount()

    def make_loan(loan_id: int) -> tuple:
        return (
            loan_id,
            rng.key(BORROWER_IDS, 3),
            rng.amount(),
            rng.label("Approved"),
            rng.label("Cash"),
        )

    def make_payment() -> tuple:
        return (
            rng.key([*LOAN_IDS, 777], 100),
            rng.amount(),
            rng.amount(),
            rng.choice(DAYS),
        )

    return {
        "borrowers": [make_borrower(n) for n in BORROWER_IDS if n not in (8, 9)],
        "employment": rng.stored(100, make_employment),
        "loan_applications": rng.stored(160, make_application),
        "bureau_records": rng.stored(60, make_bureau_record),
        "previous_loans": [make_loan(n) for n in LOAN_IDS],
        "installments": rng.stored(300, make_payment),
    }


def _generate_raw_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    borrower_ids = BORROWER_IDS + NEW_BORROWER_IDS

    def make_application() -> tuple:
        gender = rng.choice(["M", "F", "M", "F", None, "NA", "m"])
        target = rng.choice([0, 0, 1, None, 2])
        labels = rng.label("Baker"), rng.label("Degree"), rng.label("Single")
        extra_fields = rng.number(), rng.label("-")
        return (
            rng.key(borrower_ids, 501),
            gender,
            rng.number(),
            target,
            rng.choice(DAYS),
            *labels,
            *extra_fields,
        )

    def make_bureau_values() -> tuple:
        labels = rng.label("Active"), rng.label("Card")
        return rng.key(borrower_ids, 3), *labels, rng.number(), rng.number()

    def make_loan() -> tuple:
        ids = rng.key(LOAN_IDS[:9] + NEW_LOAN_IDS, 900), rng.key(borrower_ids, 3)
        return *ids, rng.number(), rng.label("Approved"), rng.label("Cash")

    def make_payment() -> tuple:
        extra_fields = rng.choice([None, 1, 2]), rng.choice(DAYS)
        return (
            rng.key(LOAN_IDS + NEW_LOAN_IDS, 100),
            rng.number(),
            rng.number(),
            rng.number(),
            *extra_fields,
        )

    valid_deliveries = [
        (
            borrower_id,
            "F",
            str(1000 * delivery_no),
            0,
            -400,
            None,
            "Degree",
            None,
            "5",
            None,
            delivery_no,
            None,
        )
        for delivery_no in (9, 10)
        for borrower_id in (1, 600, 600 + delivery_no)
    ]
    bureau_rows = rng.with_copies([make_bureau_values() for _ in range(250)])
    return {
        "raw_applications": rng.delivered([make_application() for _ in range(250)])
        + valid_deliveries,
        "raw_bureau": rng.delivered(
            [(*row, rng.choice([None, 1, 2, 3])) for row in bureau_rows]
        ),
        "raw_previous": rng.delivered([make_loan() for _ in range(250)]),
        "raw_payments": rng.delivered([make_payment() for _ in range(500)]),
    }


def _generate_imported_rows(
    rng: _RandomDataGenerator, stored_tables: dict[str, list[tuple]]
) -> list[dict]:
    """Union the stored tables into one schema, adding duplicates, nulls, other tables' columns and an unknown table."""
    rows = [
        {"table_name": name, **dict(zip(TABLES[name].schema.names, row))}
        for name, table_rows in stored_tables.items()
        for row in table_rows
    ]
    rows_with_nulls = [
        {**row, rng.choice(list(row)[1:]): None}
        for row in rng.sample(rows, len(rows) // 10)
    ]
    rows_with_extra_columns = [
        {"annuity": 1, "gender": "?", **row} for row in rng.sample(rows, 30)
    ]
    return rng.with_copies(
        [
            *rows,
            *rows_with_nulls,
            *rows_with_extra_columns,
            {**rows[0], "table_name": "Borrowers"},
        ]
    )


def _build_application_lines() -> list[tuple]:
    """Build CSV lines for two readable files, three with an invalid header and one with no header."""
    headers = [
        _HEADER,
        f'"TARGET",X,{_HEADER}',
        _HEADER.lower(),
        _HEADER.partition(",")[2],
        "",
    ]
    bodies = {file_id: _LINES * (9 if file_id == 2 else 2) for file_id in range(1, 7)}
    return [
        *((file_id, 1, header) for file_id, header in enumerate(headers, start=1)),
        *(
            (file_id, line_no, line)
            for file_id, lines in bodies.items()
            for line_no, line in enumerate(lines, start=2)
        ),
    ]
