"""Load applications with all-or-nothing semantics: one invalid row rejects its entire delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every

from loanloom.functions.aggregates import coalesce_zero
from loanloom.ingest import screening
from loanloom.ingest.cleaning import clean
from loanloom.ingest.constraints import enforce_constraints
from loanloom.ingest.serial_ids import with_serial_ids
from loanloom.operators.joins import lookup_join
from loanloom.schemas import (
    BORROWERS,
    EMPLOYMENT,
    LOAN_APPLICATIONS,
    RAW_APPLICATIONS,
    TableSpec,
)
from loanloom.scratch import checkpoint, spool
from loanloom.session import run_concurrently
from loanloom.sources.warehouse import Batch, Warehouse

VERDICTS_TABLE = "delivery_verdicts"

_DELIVERY_COLUMN = "delivery_no"


def validate_deliveries(validated_df: DataFrame) -> DataFrame:
    """Count each delivery's constraint violations by type. A delivery is ``accepted`` if it has none."""
    violations = screening.build_application_rules()
    return validated_df.groupBy(_DELIVERY_COLUMN).agg(
        count("*").alias("rows_offered"),
        count_if(violations["borrower_id_not_null"]).alias("null_keys"),
        count_if(violations["gender_in_list"]).alias("bad_genders"),
        count_if(
            violations["income_not_negative"] | violations["income_not_oversize"]
        ).alias("bad_incomes"),
        count_if(violations["target_in_list"]).alias("bad_targets"),
        every(col(screening.STATUS_COLUMN) == screening.LOADED).alias("accepted"),
    )


def load_valid_deliveries(
    warehouse: Warehouse, raw_applications_df: DataFrame, batch: Batch
) -> DataFrame:
    """Append the fully valid deliveries to ``borrowers``, ``employment`` and ``loan_applications``.

    Equivalent to loading the deliveries sequentially in ascending order. Because each is validated
    independently, all are processed together, so the cost does not depend on the number of deliveries.
    Returns each delivery's validation result and ``borrowers_added``, which are also saved to the warehouse.
    """
    cleaned_df = clean(
        raw_applications_df, RAW_APPLICATIONS, apart_by=[_DELIVERY_COLUMN]
    )
    validated_df = checkpoint(screening.validate_applications(cleaned_df))
    delivery_status_df = spool(validate_deliveries(validated_df))
    accepted_df = lookup_join(
        validated_df,
        _DELIVERY_COLUMN,
        delivery_status_df.filter("accepted").select(_DELIVERY_COLUMN),
        how="left_semi",
    )
    id_order = [
        _DELIVERY_COLUMN,
        *screening.build_application_rows(accepted_df).columns,
    ]

    def append_to_table(spec: TableSpec) -> None:
        table = warehouse.table(spec.name)
        if table.has(batch):
            return
        if spec is BORROWERS:
            df = checkpoint(
                screening.select_new_borrowers(
                    accepted_df, table.read(), [_DELIVERY_COLUMN]
                )
            )
            metadata = None
        elif spec is EMPLOYMENT:
            employment_df = checkpoint(
                screening.build_employment_rows(accepted_df, per=[_DELIVERY_COLUMN])
            )
            df, metadata, _ = with_serial_ids(employment_df, spec.key, table)
        else:
            df, metadata, _ = with_serial_ids(
                accepted_df.select(*id_order), spec.key, table, id_order
            )
        enforce_constraints(df, spec, warehouse)
        table.write(df.drop(_DELIVERY_COLUMN), batch, notes=metadata).publish()

    append_to_table(BORROWERS)
    list(
        run_concurrently(
            warehouse.spark, append_to_table, [EMPLOYMENT, LOAN_APPLICATIONS]
        )
    )

    # Build the report last, from committed data, so it never counts rows that an interrupted load didn't write.
    first_deliveries_df = accepted_df.groupBy(BORROWERS.key).agg(
        F.min(_DELIVERY_COLUMN).alias(_DELIVERY_COLUMN)
    )
    written_df = first_deliveries_df.join(
        warehouse.table(BORROWERS.name).read(batch), BORROWERS.key, "left_semi"
    )
    added_counts_df = written_df.groupBy(_DELIVERY_COLUMN).agg(
        count("*").alias("borrowers_added")
    )
    report_df = delivery_status_df.join(
        added_counts_df, _DELIVERY_COLUMN, "left"
    ).withColumn("borrowers_added", coalesce_zero("borrowers_added"))
    warehouse.table(VERDICTS_TABLE).append(report_df, batch)
    return warehouse.table(VERDICTS_TABLE).read(batch)
