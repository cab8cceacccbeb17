"""Schemas for raw input files and warehouse tables, including table constraints."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Check:
    """A named CHECK constraint on a single column. As in SQL, null values pass."""

    name: str
    column: str
    predicate: str


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints of a warehouse table.

    The first column is the primary key; if ``serial`` is set, it is a surrogate key generated by the loader.
    A table with a ``parent`` has a non-null foreign key that must reference an existing parent row.
    """

    name: str
    schema: StructType
    serial: bool = False
    parent: "TableSpec | None" = None
    checks: tuple[Check, ...] = ()

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def content_columns(self) -> list[str]:
        """The columns populated from the input, which excludes any surrogate key."""
        return self.schema.names[1:] if self.serial else list(self.schema.names)


BORROWERS = TableSpec(
    "borrowers",
    struct(
        borrower_id=ID, gender=TEXT, income=MONEY, education=TEXT, family_status=TEXT
    ),
    checks=(
        Check("gender_in_list", "gender", "gender IN ('M', 'F', 'XNA')"),
        Check("income_not_negative", "income", "income >= 0"),
    ),
)
EMPLOYMENT = TableSpec(
    "employment",
    struct(employment_id=ID, borrower_id=ID, years_employed=INT, occupation_type=TEXT),
    serial=True,
    parent=BORROWERS,
    checks=(
        Check("years_employed_not_negative", "years_employed", "years_employed >= 0"),
    ),
)
LOAN_APPLICATIONS = TableSpec(
    "loan_applications",
    struct(
        application_id=ID,
        borrower_id=ID,
        loan_amount=MONEY,
        annuity=MONEY,
        credit_term=INT,
        target=INT,
    ),
    serial=True,
    parent=BORROWERS,
    checks=(
        Check("loan_amount_not_negative", "loan_amount", "loan_amount >= 0"),
        Check("target_in_list", "target", "target IN (0, 1)"),
    ),
)
BUREAU_RECORDS = TableSpec(
    "bureau_records",
    struct(
        bureau_id=ID,
        borrower_id=ID,
        credit_active=TEXT,
        credit_type=TEXT,
        credit_amount=MONEY,
        overdue_amount=MONEY,
    ),
    serial=True,
    parent=BORROWERS,
)
PREVIOUS_LOANS = TableSpec(
    "previous_loans",
    struct(
        previous_loan_id=ID,
        borrower_id=ID,
        loan_amount=MONEY,
        contract_status=TEXT,
        loan_type=TEXT,
    ),
    parent=BORROWERS,
)
INSTALLMENTS = TableSpec(
    "installments",
    struct(
        installment_id=ID,
        previous_loan_id=ID,
        installment_amount=MONEY,
        payment_amount=MONEY,
        days_late=INT,
    ),
    serial=True,
    parent=PREVIOUS_LOANS,
)

# Stages are in dependency order: each table's parent is in the previous stage.
TABLE_LOAD_STAGES = (
    (BORROWERS,),
    (EMPLOYMENT, LOAN_APPLICATIONS, BUREAU_RECORDS, PREVIOUS_LOANS),
    (INSTALLMENTS,),
)
TABLES = {spec.name: spec for stage in TABLE_LOAD_STAGES for spec in stage}


class RawColumnType(Enum):
    """The logical type of a raw column. Amounts and days are read as strings and parsed during cleaning."""

    ID = "id"
    INTEGER = "integer"
    LABEL = "label"
    AMOUNT = "amount"
    DAY = "day"


@dataclass(frozen=True)
class RawColumn:
    """A source column to load, with its warehouse column name and the default for missing values."""

    name: str
    kind: RawColumnType
    stored_as: str
    default: str | int | None = None

    @property
    def data_type(self) -> DataType:
        return {RawColumnType.ID: ID, RawColumnType.INTEGER: INT}.get(self.kind, TEXT)

    @property
    def is_numeric_text(self) -> bool:
        return self.kind in (RawColumnType.AMOUNT, RawColumnType.DAY)


@dataclass(frozen=True)
class RawLayout:
    """An input file layout: the columns the loader reads and the audit-only ``extras``."""

    name: str
    file_name: str
    columns: tuple[RawColumn, ...]
    extras: StructType

    @property
    def loaded_schema(self) -> StructType:
        return struct(**{column.name: column.data_type for column in self.columns})

    @property
    def schema(self) -> StructType:
        """The full raw schema, ending with the delivery number and source timestamp metadata columns."""
        metadata_schema = struct(delivery_no=INT, recorded_at=TimestampNTZType())
        return StructType([*self.loaded_schema, *self.extras, *metadata_schema])

    @property
    def amounts(self) -> list[str]:
        return [
            column.name
            for column in self.columns
            if column.kind is RawColumnType.AMOUNT
        ]

    @property
    def stored_names(self) -> dict[str, str]:
        return {column.name: column.stored_as for column in self.columns}


RAW_APPLICATIONS = RawLayout(
    "raw_applications",
    "application_train.csv",
    (
        RawColumn("sk_id_curr", RawColumnType.ID, "borrower_id"),
        RawColumn("code_gender", RawColumnType.LABEL, "gender", "XNA"),
        RawColumn("amt_income_total", RawColumnType.AMOUNT, "income", 0),
        RawColumn("target", RawColumnType.INTEGER, "target", 0),
        RawColumn("days_employed", RawColumnType.INTEGER, "years_employed"),
        RawColumn("occupation_type", RawColumnType.LABEL, "occupation_type"),
        RawColumn("name_education_type", RawColumnType.LABEL, "education"),
        RawColumn("name_family_status", RawColumnType.LABEL, "family_status"),
    ),
    extras=struct(amt_credit=TEXT, remark=TEXT),
)
RAW_BUREAU = RawLayout(
    "raw_bureau",
    "bureau.csv",
    (
        RawColumn("sk_id_curr", RawColumnType.ID, "borrower_id"),
        RawColumn("credit_active", RawColumnType.LABEL, "credit_active", "UNKNOWN"),
        RawColumn("credit_type", RawColumnType.LABEL, "credit_type", "UNKNOWN"),
        RawColumn("amt_credit_sum", RawColumnType.AMOUNT, "credit_amount", 0),
        RawColumn("amt_credit_sum_overdue", RawColumnType.AMOUNT, "overdue_amount", 0),
    ),
    extras=struct(sk_id_bureau=ID),
)
RAW_PREVIOUS = RawLayout(
    "raw_previous",
    "previous_application.csv",
    (
        RawColumn("sk_id_prev", RawColumnType.ID, "previous_loan_id"),
        RawColumn("sk_id_curr", RawColumnType.ID, "borrower_id"),
        RawColumn("amt_credit", RawColumnType.AMOUNT, "loan_amount", 0),
        RawColumn(
            "name_contract_status", RawColumnType.LABEL, "contract_status", "UNKNOWN"
        ),
        RawColumn("name_contract_type", RawColumnType.LABEL, "loan_type", "UNKNOWN"),
    ),
    extras=struct(),
)
RAW_PAYMENTS = RawLayout(
    "raw_payments",
    "installments_payments.csv",
    (
        RawColumn("sk_id_prev", RawColumnType.ID, "previous_loan_id"),
        RawColumn("amt_instalment", RawColumnType.AMOUNT, "installment_amount", 0),
        RawColumn("amt_payment", RawColumnType.AMOUNT, "payment_amount", 0),
        RawColumn("days_entry_payment", RawColumnType.DAY, "days_late", 0),
    ),
    extras=struct(num_instalment=INT, days_instalment=INT),
)

RAW_LAYOUTS = {
    layout.name: layout
    for layout in (RAW_APPLICATIONS, RAW_BUREAU, RAW_PREVIOUS, RAW_PAYMENTS)
}

SCHEMAS = {
    **{name: spec.schema for name, spec in TABLES.items()},
    **{name: layout.schema for name, layout in RAW_LAYOUTS.items()},
    "application_lines": struct(file_id=ID, line_no=ID, line_text=TEXT),
    "imported_rows": struct(
        **{
            field.name: field.dataType
            for spec in TABLES.values()
            for field in spec.schema
        },
        table_name=TEXT
    ),
    "cohort_filters": struct(
        cohort_id=ID, gender=TEXT, education=TEXT, income_min=INT, income_max=INT
    ),
}
