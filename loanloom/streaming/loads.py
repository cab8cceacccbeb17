"""Streaming ingestion of raw data, using the same rules as the batch load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from loanloom.functions.aggregates import sum_money
from loanloom.ingest import screening
from loanloom.ingest.cleaning import clean_values
from loanloom.marts.dimensions import BORROWER_KEY, LOAN_KEY
from loanloom.operators.joins import lookup_join, prefilter_by_keys, with_join_hint
from loanloom.schemas import RAW_APPLICATIONS, RAW_PAYMENTS
from loanloom.scratch import cached
from loanloom.sources.warehouse import Batch, TableRewrittenError, Warehouse
from loanloom.streaming.cleaning import clean_stream
from loanloom.streaming.job import LandingZone, StreamingJob

_STORED_VERSION = "stored_loans_version"


class NonAtomicDeliveryError(ValueError):
    """Raised when a job needs each delivery in one micro-batch but the landing zone cannot guarantee it."""


class PaymentLoad(StreamingJob):
    """Appends cleaned payments for loans in the warehouse, deduplicated across all micro-batches."""

    name = "payment_load"
    inputs = ("raw_payments",)
    keeps_state = True

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return clean_stream(raw_df, RAW_PAYMENTS)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        validated_df = screening.validate_payments(
            batch_df, self.warehouse["previous_loans"]
        )
        self.append("quarantine", screening.quarantined(validated_df), batch)
        self.append("result", screening.accepted(validated_df), batch)


class BorrowerRegistry(StreamingJob):
    """Inserts each new borrower from their first valid application. Existing borrowers are never updated.

    Deliveries must arrive atomically and in ascending order, so that "first" doesn't depend on batch boundaries.
    """

    name = "borrower_registry"
    inputs = ("raw_applications",)

    def __init__(self, warehouse: Warehouse, landing_zone: LandingZone):
        if landing_zone.max_files_per_batch:
            raise NonAtomicDeliveryError(
                "A limit on files per batch could divide a delivery."
            )
        super().__init__(warehouse, landing_zone)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return screening.validate_applications(
            clean_values(raw_df, RAW_APPLICATIONS, keep=["delivery_no"])
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        registry_table = self.table()
        existing_ids = self.warehouse["borrowers"].select(BORROWER_KEY)
        if registry_table.exists():
            existing_ids = existing_ids.union(
                registry_table.read().select(BORROWER_KEY)
            )
        self.append("quarantine", screening.quarantined(batch_df), batch)
        new_borrowers = screening.select_new_borrowers(
            screening.accepted(batch_df), existing_ids, ["delivery_no"]
        )
        self.append("result", new_borrowers, batch)


class PaymentMatcher(StreamingJob):
    """Buffers each payment until its loan appears in the warehouse or the stream, then emits it.

    A stream-stream join could not expose pending payments, would keep every payment in state indefinitely, and
    would put all payments for a loan in one partition. Instead, the job maintains two append-only tables:
    payments that were unmatched on arrival, and known loans. Each micro-batch appends to both, and looks up
    buffered payments only for the loans that it added.
    """

    name = "payment_matcher"
    inputs = ("raw_payments", "raw_previous")
    keeps_state = True

    def transform(self, raw_payments: DataFrame, raw_previous: DataFrame) -> DataFrame:
        payments = clean_stream(raw_payments.dropna(subset="sk_id_prev"), RAW_PAYMENTS)
        loans = raw_previous.select("sk_id_prev").dropna()
        combined_df = payments.withColumn("is_loan", lit(False)).unionByName(
            loans.withColumn("is_loan", lit(True)), allowMissingColumns=True
        )
        return combined_df.withColumnsRenamed(RAW_PAYMENTS.stored_names)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        known_loans = self.table("known_loans")
        pending_table = self.table("waiting")
        if pending_table.has(batch):
            return
        # Commit the known loans first, pinning the ``previous_loans`` version, and the pending payments last.
        # A replayed batch then gets the same matched/pending split, even if the warehouse has changed since.
        if not known_loans.has(batch):
            version = self.warehouse.table("previous_loans").version
            new_loans = self._new_loans(
                batch_df.filter("is_loan").select(LOAN_KEY), version
            )
            self.append("known_loans", new_loans, batch, {_STORED_VERSION: version})

        payments = batch_df.filter("NOT is_loan").drop("is_loan").dropna()
        stored_loans = self.warehouse.table("previous_loans").read(
            version=known_loans.notes[_STORED_VERSION]
        )
        stored_lookup = stored_loans.select(LOAN_KEY, lit("stored").alias("stored"))
        joined_df = lookup_join(payments, LOAN_KEY, stored_lookup, known_loans.read())
        loan_state = coalesce("stored", "loan_state")
        added_loans = known_loans.read(batch)
        with cached(
            joined_df.withColumn("loan_state", loan_state).drop("stored")
        ) as labelled_df:
            matched = labelled_df.filter("loan_state IS NOT NULL")
            if pending_table.exists() and not added_loans.isEmpty():
                matched = matched.unionByName(
                    lookup_join(
                        pending_table.read(), LOAN_KEY, added_loans, how="inner"
                    )
                )
            self.append("result", matched, batch)
            self.append(
                "waiting",
                labelled_df.filter("loan_state IS NULL").drop("loan_state"),
                batch,
            )

    def still_waiting(self) -> DataFrame:
        """Return the payments that have not been matched to a loan yet."""
        known_loans = self.table("known_loans").read()
        return lookup_join(
            self.table("waiting").read(), LOAN_KEY, known_loans, how="left_anti"
        )

    def read(self) -> DataFrame:
        """Return the ``loan_state``, ``payments`` count and ``total_paid`` for each loan with payments."""
        pending_df = self.still_waiting().withColumn("loan_state", lit("waiting"))
        return (
            pending_df.unionByName(self.table().read())
            .groupBy(LOAN_KEY)
            .agg(
                # "stored" takes precedence if a loan arrived on the stream before it reached the warehouse.
                F.max("loan_state").alias("loan_state"),
                count("*").alias("payments"),
                sum_money("payment_amount").alias("total_paid"),
            )
        )

    def _new_loans(self, incoming_loans: DataFrame, stored_version: int) -> DataFrame:
        """Return incoming and newly stored loans that are not yet in ``known_loans``, with their ``loan_state``."""
        known_loans = self.table("known_loans")
        loans = incoming_loans.withColumn("loan_state", lit("arrived"))
        if not known_loans.exists():
            return loans.distinct()
        stored_loans = self.warehouse.table("previous_loans")
        try:
            newly_stored = stored_loans.appended_between(
                known_loans.notes[_STORED_VERSION], stored_version
            )
        except TableRewrittenError:
            pending_ids = self.still_waiting().select(LOAN_KEY).distinct()
            newly_stored = stored_loans.read(version=stored_version).join(
                pending_ids, LOAN_KEY, "left_semi"
            )
        loans = loans.union(newly_stored.select(LOAN_KEY, lit("stored")))
        states = loans.groupBy(LOAN_KEY).agg(F.max("loan_state").alias("loan_state"))
        return states.join(
            with_join_hint(prefilter_by_keys(known_loans.read(), LOAN_KEY, to=loans)),
            LOAN_KEY,
            "left_anti",
        )
