"""Readings on their way to keyed state, packed before the shuffle.

Spark hands rows to keyed state in Python one by one. Packed rows hold many
readings of a sensor each, so that a batch costs little more than its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larkspur.session import ship_package

# ``timed`` tells whether ``ts`` is known. An unknown temperature is NaN.
READINGS = np.dtype([("seq", "<i8"), ("ts", "<i8"), ("temperature", "<f8"), ("timed", "?")])
# Readings that a task gathers before it packs them, and the most in one row: Spark sends up to
# 10,000 rows at once, which then take no more than 64 MB.
GATHERED, PER_ROW = 1 << 19, 256


def _packed(readings: pa.Table) -> pa.RecordBatch:
    column = {name: readings[name].combine_chunks() for name in readings.column_names}
    rows = np.zeros(len(readings), READINGS)
    for name, unknown in (("seq", -1 << 63), ("ts", 0), ("temperature", np.nan)):
        rows[name] = pc.fill_null(column[name], pa.scalar(unknown, column[name].type)).to_numpy()
    rows["timed"] = pc.is_valid(column["ts"]).to_numpy(zero_copy_only=False)
    sensors = column["sensor_id"].dictionary_encode(null_encoding="encode")
    codes = sensors.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    place = np.arange(len(codes)) - np.repeat(first, np.diff([*first, len(codes)]))
    starts = np.flatnonzero(place % PER_ROW == 0)
    offsets = np.append(starts, len(codes)).astype(np.int32) * READINGS.itemsize
    packed = pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(rows[order].tobytes())])
    return pa.RecordBatch.from_arrays([sensors.dictionary.take(pa.array(codes[starts])), packed], ["sensor_id", "rows"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_, n = [], 0
    for batch in batches:
        if batch.num_rows:
            open_.append(batch)
            n += batch.num_rows
        if n >= GATHERED:
            yield _packed(pa.Table.from_batches(open_))
            open_, n = [], 0
    if open_:
        yield _packed(pa.Table.from_batches(open_))


def pack(readings: DataFrame) -> DataFrame:
    """``readings`` (seq, ts, temperature, sensor_id) as rows of sensor_id and up to ``PER_ROW`` of its readings."""
    ship_package(readings.sparkSession)
    return readings.select("seq", "ts", "temperature", "sensor_id").mapInArrow(_pack, "sensor_id string, rows binary")


def unpack(rows: pd.DataFrame) -> np.ndarray:
    """The readings of packed rows."""
    return np.frombuffer(b"".join(rows["rows"]), READINGS)
