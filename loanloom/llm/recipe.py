"""Default corpus configuration, shared by the reports and the pipeline."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from loanloom.llm.mixing import Source
from loanloom.llm.url_filter import ALLOW, BLOCK, UrlRule

# The mix targets 1.5x the corpus word count and samples each document at most twice.
MIX_SCALE = 1.5
MAX_COPIES = 2

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def source_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 3, 1, 2 in source name order."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


def is_held_out() -> Column:
    """Return a boolean column flagging the 20% of documents held out from language ID training."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(True)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")
