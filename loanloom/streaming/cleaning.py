"""Stream cleaning and deduplication, with no limit on the time between duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from loanloom.ingest.cleaning import fill_and_convert, parse
from loanloom.schemas import RawLayout


def clean_stream(
    raw_df: DataFrame, layout: RawLayout, apart_by: Sequence[str] = ()
) -> DataFrame:
    """Apply the streaming equivalent of ``ingest.cleaning.clean``."""
    return fill_and_convert(deduplicate_stream(parse(raw_df, layout, apart_by)), layout)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregation
    combines them map-side. The state stores the timestamps of the first and last batch containing the row.
    A replayed batch keeps its timestamp, so the two are equal if and only if the row is new.
    """
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
