"""Parallel record boundary detection for CSV files whose quoted fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know whether it
is inside a quoted field, and it supports only one line separator per file. This module reads each file once,
in splits, and speculatively parses each line as if it started outside quotes. The few lines that belong to
multiline records are then merged and reparsed. Splitting a record into fields is left to Spark's parser.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from loanloom.operators.joins import with_join_hint
from loanloom.scratch import spool, materialize_and_aggregate

# A field is quoted only if it starts with a quote. Outside quotes, CR, LF and CRLF all terminate a record.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTE}"[^,\r\n]*+|[^",\r\n][^,\r\n]*+|)'
RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = rf"\A(?:{_FIELD}[,\r\n])*+{_OPEN_QUOTE}\z"

_SPLIT = ("file", "split")

# Flags for whether a line or split ends inside quotes, one per initial state: outside or inside quotes.
_OUTCOMES = ("from_outside", "from_inside")


class MalformedCsvError(ValueError):
    """A file cannot be split into records."""


def parse_records(
    spark: SparkSession,
    files: Sequence[str],
    line_end: str,
    parse: Callable[[Column], Column],
) -> DataFrame:
    """Return the rows of all files, using ``parse`` to convert an array of raw records to an array of rows.

    Files are split on ``line_end``. Other line endings produce the same rows, with less parallelism.
    """

    def parse_rows(text: Column) -> Column:
        text = btrim(text, lit("\r\n"))
        has_line_breaks = text.contains("\r") | text.contains("\n")
        records = when(
            has_line_breaks, regexp_extract_all(text, lit(RECORD), 0)
        ).otherwise(array(text))
        return parse(records).alias("rows")

    line = col("value")
    lines = spark.read.text(list(files), lineSep=line_end).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        _ends_in_quotes(line).alias("from_outside"),
        (~line.contains('"') | _ends_in_quotes(concat(lit('"'), line))).alias(
            "from_inside"
        ),
        line,
        parse_rows(line),
    )
    lines, open_quote_count = materialize_and_aggregate(lines, count_if("from_outside"))
    if not open_quote_count:
        return lines.select(inline("rows"))

    multiline_ids = _find_multiline_record_lines(lines.drop("value", "rows"))
    sorted_lines = sort_array(collect_list(struct("split", "line_no", "value")))
    multiline_df = (
        lines.join(with_join_hint(multiline_ids), "line_no")
        .groupBy("file", "record_no")
        .agg(array_join(sorted_lines["value"], line_end).alias("value"))
        .select(parse_rows(line))
    )
    single_line_df = lines.join(
        with_join_hint(multiline_ids.select("line_no")), "line_no", "left_anti"
    ).select("rows")
    return spool(single_line_df.union(multiline_df).select(inline("rows")))


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return the ``line_no`` and ``record_no`` of lines that start or end inside quotes.

    Each split is evaluated for both possible initial quote states. The actual state is then resolved from
    one summary row per split. Only positions and flags are shuffled.
    """
    split_window = Window.partitionBy(*_SPLIT).orderBy("line_no")
    record_counts = {
        f"ends_{state}": count_if(~col(state)).over(split_window) for state in _OUTCOMES
    }
    previous = {
        f"was_{state}": lag(state, default=state == "from_inside").over(split_window)
        for state in _OUTCOMES
    }
    lines = _accumulate_quote_state(lines, split_window).withColumns(
        record_counts | previous
    )

    file_window = Window.partitionBy("file").orderBy("split")
    last_line_values = (
        max_by(name, "line_no").alias(name) for name in (*_OUTCOMES, *record_counts)
    )
    count = _select_by_quote_state(*record_counts)
    splits = (
        _accumulate_quote_state(
            lines.groupBy(*_SPLIT).agg(*last_line_values), file_window
        )
        .withColumn(
            "starts_inside", lag("from_outside", default=False).over(file_window)
        )
        .withColumn(
            "never_closes",
            col("from_outside") & lead("split").over(file_window).isNull(),
        )
        .select(
            *_SPLIT,
            "starts_inside",
            "never_closes",
            (F.sum(count).over(file_window) - count).alias("earlier"),
        )
    )

    record_no = (
        col("earlier")
        + count
        - when(_select_by_quote_state(*_OUTCOMES), 0).otherwise(1)
    )
    multiline_ids, malformed_file = materialize_and_aggregate(
        lines.join(splits, list(_SPLIT))
        .filter(_select_by_quote_state(*previous) | _select_by_quote_state(*_OUTCOMES))
        .select("line_no", record_no.alias("record_no"), "file", "never_closes"),
        F.min(when(col("never_closes"), col("file"))),
    )
    if malformed_file:
        raise MalformedCsvError(f"{malformed_file} ends inside a quoted field.")
    return multiline_ids.select("line_no", "record_no")


def _ends_in_quotes(text: Column) -> Column:
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES)


def _accumulate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert the quote states of each segment (line or split) to cumulative states over ``window``.

    A segment preserves the state, toggles it or sets it unconditionally. The state after a segment is
    therefore the last one set, or else the initial one, with all subsequent toggles applied.
    """
    outside, inside = map(col, _OUTCOMES)
    flipped = col("flipped")
    last_set = last(when(outside == inside, outside != flipped), ignorenulls=True).over(
        window
    )
    end_states = {
        state: coalesce(last_set, lit(state == "from_inside")) != flipped
        for state in _OUTCOMES
    }
    parity_df = segments.withColumn(
        "flipped", count_if(outside & ~inside).over(window) % 2 == 1
    )
    return parity_df.withColumns(end_states).drop("flipped")


def _select_by_quote_state(outside_col: str, inside_col: str) -> Column:
    return when(col("starts_inside"), col(inside_col)).otherwise(col(outside_col))
