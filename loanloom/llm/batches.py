"""Helpers for running NumPy code on bounded chunks in Spark tasks and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanloom.llm.arrays import lengths_to_offsets, find_run_boundaries
from loanloom.scratch import spool

# Bytes of text a task processes at a time. Intermediate arrays can be up to 30x the size of the input text.
CHUNK_BYTES = 3 * 1024**2

# Both the JVM and the Python workers retain the buffers of the largest batch they have exchanged.
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return spool(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that divide a batch into chunks of about ``CHUNK_BYTES`` without splitting any text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(find_run_boundaries(offsets // CHUNK_BYTES).tolist())
    )


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    text_col: Column,
    *other_cols: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to the input columns as Arrow arrays.

    ``text_col`` must not be null. Only the input columns are serialized to Python; the rest stay in the JVM.
    """
    _limit_arrow_batch_size(df)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_chunk(inputs: Sequence[pa.Array], chunk: slice) -> pa.Array:
        columns = func(*(values[chunk] for values in inputs))
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def compute_batch(*inputs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_chunk(inputs, chunk) for chunk in iter_text_chunks(inputs[0])]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    compute_udf = arrow_udf(compute_batch, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    return (
        df.withColumn(result_col, compute_udf(text_col, *other_cols))
        .withColumns({name: col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, one batch per group. Requires integer keys and bounded group sizes.

    Unlike ``applyInArrow``, this has negligible per-group overhead, and ``func`` can combine the results of
    many groups within a task before emitting them.
    """

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(find_run_boundaries(*key_columns).tolist()):
                yield [column[start] for column in key_columns], batch[start:end]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(split_by_key(batches), itemgetter(0))
        yield from func(
            pa.concat_batches([batch for _, batch in group]) for _, group in groups
        )
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def rebatch_columns(
    batches: Iterable[Sequence[np.ndarray]], target_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate small batches of column arrays into batches of about ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        if len(batch[0]):
            buffer.append(batch)
            row_count += len(batch[0])
        if row_count >= target_rows:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, row_count = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Lower the Arrow batch size limit from 64 MB to ``CHUNK_BYTES`` unless the session already sets it."""
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, str(CHUNK_BYTES))
