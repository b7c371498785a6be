"""Helpers for running Python functions over Arrow batches in Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from importlib.util import find_spec
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callweave.storage import files
from callweave.storage.scratch import process_folder

# How much input a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 4 << 20
_ROWS_PER_BATCH = 256

_contexts_with_library = WeakSet()

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition; it must yield one sequence of columns per output batch."""
    return _map_batches(df, func, StructType.fromDDL(schema))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, for inherently sequential work."""

    def transform_batches(batches: Batches) -> Iterator[Sequence]:
        buffer, buffer_size = [], 0
        for row in func(_iter_rows(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, str | bytes)
            )
            if buffer_size >= SLICE_BYTES or len(buffer) == _ROWS_PER_BATCH:
                yield list(zip(*buffer))
                buffer, buffer_size = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_batches(df, transform_batches, schema)


def append_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    schema: str,
    *,
    consume=False,
) -> DataFrame:
    """Append the columns that ``func`` computes from Arrow arrays of ``input_cols``, without a shuffle.

    Existing columns with the same names are replaced. If ``consume`` is set, ``input_cols`` are dropped.
    """
    added_schema = StructType.fromDDL(schema)
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name) for name in input_cols]
    dropped_cols = {*added_schema.names, *(input_cols if consume else ())}
    passthrough_indices = [
        index for index, name in enumerate(names) if name not in dropped_cols
    ]
    positional_df = df.toDF(*(f"_{index}" for index in range(len(names))))

    def transform_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for chunk in _slices(batch, batch.column(input_indices[0])):
                yield [
                    *map(chunk.column, passthrough_indices),
                    *func(*map(chunk.column, input_indices)),
                ]

    fields = [
        *(positional_df.schema[index] for index in passthrough_indices),
        *added_schema,
    ]
    result_df = _map_batches(positional_df, transform_batches, StructType(fields))
    return result_df.toDF(
        *(df.columns[index] for index in passthrough_indices), *added_schema.names
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to current and future executors, unless they can already import it."""
    if (
        spark.sparkContext not in _contexts_with_library
        and not _executors_have_library(spark)
    ):
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, module in _iter_modules(
                resources.files("callweave"), "callweave"
            ):
                archive.writestr(name, module.read_bytes())
        path = f"{process_folder(spark)}/callweave-{uuid.uuid4().hex}.zip"
        files.create_file(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)


def _executors_have_library(spark: SparkSession) -> bool:
    def probe_library(batches):
        return batches if find_spec("callweave") else iter(())

    return bool(
        spark.range(1, numPartitions=1).mapInArrow(probe_library, "id long").collect()
    )


def _map_batches(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    ship_library(df.sparkSession)
    types = to_arrow_schema(schema).types
    names = schema.names

    def build_record_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                c if isinstance(c, pa.Array) else pa.array(c, t)
                for c, t in zip(columns, types)
            ]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return df.mapInArrow(build_record_batches, schema)


def _slices(batch: pa.RecordBatch, column: pa.Array) -> Batches:
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                )
            )


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
