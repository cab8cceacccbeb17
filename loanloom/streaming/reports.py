"""Reports that are updated incrementally after each micro-batch."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    inline,
    lit,
    struct,
    to_date,
)

from loanloom.functions import parsing
from loanloom.functions.aggregates import indicator, coalesce_zero, rounded_ratio
from loanloom.ingest import screening
from loanloom.marts.dimensions import BORROWER_KEY, LOAN_KEY
from loanloom.operators.frames import sum_by_key
from loanloom.operators.joins import lookup_join, prefilter_by_keys
from loanloom.operators.ranking import top_k_per_group
from loanloom.reports import payments
from loanloom.reports.payments import PAYMENT_COLUMNS, LATENESS_RANK_COL
from loanloom.schemas import (
    MONEY_TOTAL,
    RAW_APPLICATIONS,
    RAW_BUREAU,
    RAW_PAYMENTS,
    RawColumnType,
)
from loanloom.scratch import cached, spool
from loanloom.sources.warehouse import Batch, Warehouse
from loanloom.streaming.cleaning import clean_stream
from loanloom.streaming.job import LandingZone, StreamingJob
from loanloom.streaming.upserts import UpsertTable


class IncomingKpis(StreamingJob):
    """Maintains running KPIs over all valid, deduplicated applications."""

    name = "incoming_kpis"
    inputs = ("raw_applications",)
    keeps_state = True

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return screening.accepted(
            screening.validate_applications(clean_stream(raw_df, RAW_APPLICATIONS))
        ).select(
            lit(1).cast("long").alias("total_applications"),
            col("income").cast(MONEY_TOTAL).alias("total_income"),
            col("target").cast("long").alias("total_defaults"),
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        table = self.table()
        if table.exists():
            batch_df = batch_df.unionByName(table.read().select(*batch_df.columns))
        kpis = sum_by_key(batch_df).select(
            coalesce_zero("total_applications").alias("total_applications"),
            rounded_ratio(col("total_defaults") * 100, "total_applications").alias(
                "default_rate_pct"
            ),
            rounded_ratio("total_income", "total_applications").alias("avg_income"),
            "total_defaults",
            "total_income",
        )
        table.replace(kpis, batch)

    def read(self) -> DataFrame:
        return self.table().read().drop("total_income")


class DailyPayments(StreamingJob):
    """Aggregates amounts due and paid by recording date. Late rows update the date they were recorded on."""

    name = "daily_payments"
    inputs = ("raw_payments",)
    keeps_state = True

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return clean_stream(
            raw_df.dropna(subset="recorded_at"), RAW_PAYMENTS, apart_by=["recorded_at"]
        ).select(
            to_date("recorded_at").alias("recorded_on"),
            lit(1).cast("long").alias("payments"),
            indicator(col("amt_payment") < col("amt_instalment")).alias(
                "short_payments"
            ),
            coalesce_zero("amt_instalment").cast(MONEY_TOTAL).alias("total_due"),
            coalesce_zero("amt_payment").cast(MONEY_TOTAL).alias("total_paid"),
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        UpsertTable(self.table(), "recorded_on").add(batch_df, batch)

    def read(self) -> DataFrame:
        return UpsertTable(self.table(), "recorded_on").read()


class BureauDeliveryQuality(StreamingJob):
    """Counts rows with data quality issues in each weekly bureau delivery, by issue type.

    ``borrower_ids`` is a single-column DataFrame of all known borrowers. Delivery 1 covers the week that begins
    on ``first_week``, and a row is late if it was recorded before its delivery's week.
    """

    name = "bureau_delivery_quality"
    inputs = ("raw_bureau",)

    def __init__(
        self,
        warehouse: Warehouse,
        landing_zone: LandingZone,
        borrower_ids: DataFrame,
        first_week: date,
    ):
        super().__init__(warehouse, landing_zone)
        distinct_ids = spool(borrower_ids.toDF("sk_id_curr").dropna().distinct())
        self._known = distinct_ids.withColumn("known", lit(True))
        self._first_week = first_week

    def transform(self, raw_df: DataFrame) -> DataFrame:
        credit, overdue = map(col, RAW_BUREAU.amounts)
        recorded_day_offset = datediff("recorded_at", lit(self._first_week))
        week_start_offset = (col("delivery_no").cast("long") - 1) * 7

        def is_invalid_amount(raw_amount: Column) -> Column:
            is_valid = coalesce(
                parsing.fits(parsing.parse_number(raw_amount), RawColumnType.AMOUNT),
                lit(False),
            )
            return ~parsing.is_missing(raw_amount) & ~is_valid

        return raw_df.select(
            "delivery_no",
            "sk_id_curr",
            (parsing.is_missing(credit) | parsing.is_missing(overdue)).alias(
                "has_missing_amount"
            ),
            (is_invalid_amount(credit) | is_invalid_amount(overdue)).alias(
                "has_bad_amount"
            ),
            (recorded_day_offset < week_start_offset).alias("is_late"),
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        has_key = col("sk_id_curr").isNotNull()
        metric_conditions = {
            "rows_received": lit(True),
            "null_keys": ~has_key,
            "unknown_borrowers": has_key & col("known").isNull(),
            "missing_amounts": col("has_missing_amount"),
            "bad_amounts": col("has_bad_amount"),
            "late_rows": col("is_late"),
        }
        metrics = lookup_join(batch_df, "sk_id_curr", self._known).select(
            "delivery_no",
            *(
                indicator(condition).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        if self.table().exists():
            metrics = metrics.unionByName(self.read())
        self.table().replace(sum_by_key(metrics, "delivery_no"), batch)


class PaymentBehavior(StreamingJob):
    """Tracks each borrower's five most delayed payments and mean lateness.

    Each micro-batch needs only the top five payments, a sum and a count per borrower, so historical payments
    are never rescanned and the stored summary does not grow with a borrower's history.
    """

    name = "payment_behavior"
    inputs = ("installments",)
    k = 5

    def transform(self, installments: DataFrame) -> DataFrame:
        return installments.select(*PAYMENT_COLUMNS)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        summary_table = UpsertTable(self.table(), BORROWER_KEY)
        batch_loan_ids = batch_df.select(LOAN_KEY).distinct()
        stored_loans = prefilter_by_keys(
            self.warehouse["previous_loans"].select(LOAN_KEY, BORROWER_KEY),
            LOAN_KEY,
            to=batch_df,
        )
        with (
            cached(stored_loans.join(batch_loan_ids, LOAN_KEY, "left_semi")) as loans,
            cached(payments.compute_lateness_totals(batch_df, loans)) as totals,
        ):
            most_delayed = payments.get_most_delayed_payments(batch_df, loans, self.k)
            if self.table().exists():
                totals, most_delayed = self._merged(
                    summary_table.read(keys=totals), totals, most_delayed
                )
            top_k_list = collect_list(
                struct(*PAYMENT_COLUMNS, LATENESS_RANK_COL)
            ).alias("worst")
            summary_table.upsert(
                totals.join(
                    most_delayed.groupBy(BORROWER_KEY).agg(top_k_list), BORROWER_KEY
                ),
                batch,
            )

    def read(self) -> DataFrame:
        exploded_df = (
            UpsertTable(self.table(), BORROWER_KEY).read().select("*", inline("worst"))
        )
        return exploded_df.select(
            BORROWER_KEY,
            *PAYMENT_COLUMNS,
            payments.borrower_mean_lateness(),
            LATENESS_RANK_COL,
        )

    def _merged(
        self, existing: DataFrame, totals: DataFrame, most_delayed: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Merge a micro-batch's totals and most delayed payments with the ``existing`` borrower summaries."""
        candidates = most_delayed.unionByName(
            existing.select(BORROWER_KEY, inline("worst"))
        ).drop(LATENESS_RANK_COL)
        return (
            sum_by_key(totals.unionByName(existing.drop("worst")), BORROWER_KEY),
            top_k_per_group(
                candidates,
                [BORROWER_KEY],
                payments.lateness_order(),
                self.k,
                LATENESS_RANK_COL,
            ),
        )
