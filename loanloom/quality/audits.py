"""Read-only audits of how cleaning and loading affect the raw input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, when

from loanloom.functions import parsing
from loanloom.functions.aggregates import (
    COPIES_COLUMN,
    count_where,
    sum_money,
    coalesce_zero,
)
from loanloom.ingest import cleaning, screening
from loanloom.operators.copies import collapse_duplicates
from loanloom.operators.frames import create_literal_df, union_with_label, union_all
from loanloom.schemas import (
    BORROWERS,
    INT,
    MONEY,
    PREVIOUS_LOANS,
    RAW_APPLICATIONS,
    RAW_BUREAU,
    RAW_LAYOUTS,
    RAW_PAYMENTS,
    RAW_PREVIOUS,
    TEXT,
    RawColumnType,
    RawColumn,
    TableSpec,
    struct,
)
from loanloom.scratch import spool
from loanloom.sources.folder import TableProvider

_LOADED_COLUMNS = [
    (name, column) for name, layout in RAW_LAYOUTS.items() for column in layout.columns
]


def profile_values(raw: TableProvider) -> DataFrame:
    """Count the missing, unparseable, out-of-range and distinct values in every loaded column."""
    column_no = col("column_no")
    text = col("text")
    number = col("number")
    limits = array(
        *(lit(parsing.SIZE_LIMITS.get(column.kind)) for _, column in _LOADED_COLUMNS)
    )
    is_numeric = limits[column_no].isNotNull()
    is_missing = parsing.is_missing(text)
    metrics_df = (
        _count_values(raw, _LOADED_COLUMNS)
        .withColumn("number", when(is_numeric, parsing.parse_number(text)))
        .groupBy(column_no)
        .agg(
            F.sum(COPIES_COLUMN).alias("total_rows"),
            count_where(is_missing, COPIES_COLUMN).alias("missing_values"),
            count_where(
                is_numeric & ~is_missing & number.isNull(), COPIES_COLUMN
            ).alias("junk_values"),
            count_where(F.abs(number) >= limits[column_no], COPIES_COLUMN).alias(
                "oversize_values"
            ),
            count_if(~is_missing).alias("distinct_values"),
        )
    )
    return _fill_column_metrics(metrics_df, _LOADED_COLUMNS)


def audit_money_precision(raw: TableProvider) -> DataFrame:
    """Measure the rounding error that 32-bit float conversion introduces in each amount column."""
    columns = [
        (table, column)
        for table, column in _LOADED_COLUMNS
        if column.kind is RawColumnType.AMOUNT
    ]
    text, drift = col("text"), col("drift")
    metrics_df = (
        _count_values(raw, columns)
        .withColumn(
            "drift",
            parsing.to_money(parsing.parse_number(text)) - parsing.exact_money(text),
        )
        .groupBy("column_no")
        .agg(
            count_where(drift.isNotNull(), COPIES_COLUMN).alias("numbers"),
            count_where(drift != 0, COPIES_COLUMN).alias("changed"),
            sum_money(drift * col(COPIES_COLUMN)).alias("net_drift"),
            F.max(F.abs(drift)).cast(MONEY).alias("max_drift"),
        )
    )
    return _fill_column_metrics(metrics_df, columns)


def audit_collapsed_bureau_records(raw_bureau: DataFrame) -> DataFrame:
    """Return the bureau record count and amounts lost to deduplication for each borrower.

    The loader ignores the bureau record ID. This audit uses it to distinguish separate records with
    identical values from redeliveries of the same record.
    """
    keyed_df = raw_bureau.dropna(subset=["sk_id_curr", "sk_id_bureau"])
    records_df = cleaning.parse(keyed_df, RAW_BUREAU, keep=["sk_id_bureau"]).distinct()
    collapsed_df = collapse_duplicates(records_df.drop("sk_id_bureau")).filter(
        col(COPIES_COLUMN) > 1
    )
    lost_count = col(COPIES_COLUMN) - 1
    return (
        cleaning.fill_and_convert(collapsed_df, RAW_BUREAU)
        .groupBy(col("sk_id_curr").alias("borrower_id"))
        .agg(
            F.sum(lost_count).alias("lost_records"),
            sum_money(lost_count * col("amt_credit_sum")).alias("lost_credit_amount"),
            sum_money(lost_count * col("amt_credit_sum_overdue")).alias(
                "lost_overdue_amount"
            ),
        )
    )


def reconcile_load(raw: TableProvider, stored: TableProvider) -> DataFrame:
    """Count each raw table's rows by outcome for a dry run of a load into ``stored``."""
    cleaned_dfs = {
        name: cleaning.clean(raw[name], layout) for name, layout in RAW_LAYOUTS.items()
    }

    def get_post_load_ids(spec: TableSpec, validated_df: DataFrame) -> DataFrame:
        return (
            stored[spec.name]
            .select(spec.key)
            .union(screening.accepted(validated_df).select(spec.key))
        )

    applications_df = screening.validate_applications(
        cleaned_dfs[RAW_APPLICATIONS.name]
    )
    borrower_ids_df = spool(get_post_load_ids(BORROWERS, applications_df).distinct())
    bureau_df = screening.validate_bureau(
        cleaned_dfs[RAW_BUREAU.name], borrower_ids_df, raw[RAW_BUREAU.name]
    )
    previous_loans_df = screening.validate_previous_loans(
        cleaned_dfs[RAW_PREVIOUS.name],
        borrower_ids_df,
        stored[PREVIOUS_LOANS.name],
        raw[RAW_PREVIOUS.name],
    )
    previous_loans_df = spool(
        previous_loans_df.select(PREVIOUS_LOANS.key, screening.STATUS_COLUMN)
    )
    loan_ids_df = get_post_load_ids(PREVIOUS_LOANS, previous_loans_df)
    payments_df = screening.validate_payments(
        cleaned_dfs[RAW_PAYMENTS.name], loan_ids_df, raw[RAW_PAYMENTS.name]
    )

    validated = zip(
        RAW_LAYOUTS,
        (applications_df, bureau_df, previous_loans_df, payments_df),
        strict=True,
    )
    return union_with_label(
        {name: _count_load_outcomes(raw[name], df) for name, df in validated},
        "source_table",
    )


def _count_load_outcomes(raw: DataFrame, validated_df: DataFrame) -> DataFrame:
    status = col(screening.STATUS_COLUMN)
    rows_read = count_if(status.isNull())
    return (
        raw.select(lit(None).alias(screening.STATUS_COLUMN))
        .union(validated_df.select(status))
        .agg(
            rows_read.alias("rows_read"),
            (rows_read - count(status)).alias("repeats"),
            count_if(status == screening.ALREADY_STORED).alias("already_stored"),
            count_if(status == screening.ORPHAN).alias("orphans"),
            count_if(status == screening.QUARANTINED).alias("quarantined"),
            count_if(status == screening.LOADED).alias("loaded"),
        )
    )


def _count_values(
    raw: TableProvider, columns: list[tuple[str, RawColumn]]
) -> DataFrame:
    """Count occurrences (``copies``) of each ``text`` value per ``column_no``, an index into ``columns``.

    Each table is scanned once, and callers only need to parse each distinct value once.
    """

    def unpivot_table(table: str) -> DataFrame:
        value_structs = [
            F.struct(
                lit(i).alias("column_no"), col(column.name).cast("string").alias("text")
            )
            for i, (name, column) in enumerate(columns)
            if name == table
        ]
        return raw[table].select(inline(array(*value_structs)))

    return collapse_duplicates(union_all(map(unpivot_table, dict(columns))))


def _fill_column_metrics(
    metrics_df: DataFrame, columns: list[tuple[str, RawColumn]]
) -> DataFrame:
    """Add table and column names to ``metrics_df``. Metrics default to 0 for columns of empty tables."""
    names_df = create_literal_df(
        metrics_df.sparkSession,
        ((i, table, column.name) for i, (table, column) in enumerate(columns)),
        struct(column_no=INT, table_name=TEXT, column_name=TEXT),
    )
    metric_cols = (
        coalesce_zero(f.name).cast(f.dataType).alias(f.name)
        for f in metrics_df.drop("column_no").schema
    )
    return names_df.join(metrics_df, "column_no", "left").select(
        "table_name", "column_name", *metric_cols
    )
