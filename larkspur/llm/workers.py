"""Running this package's Python functions on executors, batch by batch."""

from __future__ import annotations

import importlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larkspur.session import add_package, work_dir


def map_batches(df: DataFrame, function: Callable, schema: str | StructType, *args) -> DataFrame:
    """``df.mapInArrow`` with ``function(batches, *args)``, a top-level function.

    The function is looked up by name on the worker, so that what its module
    keeps between tasks (loaded tokenizers, words already encoded) is reused.
    """
    add_package(df.sparkSession)
    module, name = function.__module__, function.__name__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from getattr(importlib.import_module(module), name)(batches, *args)

    return df.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` (text) holds about ``max_bytes`` in each;
    a longer single text is a slice of its own."""
    for batch in batches:
        start, size = 0, 0
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for i, n in enumerate(lengths.tolist()):
            if size and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)


def numbered_rows(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``df`` written with a number for each row, and the name of that column.

    Ids may repeat; the number, once written, is the row's own whoever reads it.
    """
    name, folder = f"row_{uuid.uuid4().hex}", work_dir(df.sparkSession, job)
    df.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder), name


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which a cluster sizes to its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows in a row with the same ``key``, as one table each, also across batches.
    The rows must come sorted by ``key``; one run is held in memory at a time."""
    open_, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if open_ and keys[a] != last:
                yield pa.Table.from_batches(open_)
                open_ = []
            open_.append(batch.slice(a, b - a))
            last = keys[a]
    if open_:
        yield pa.Table.from_batches(open_)
