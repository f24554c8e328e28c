"""Keyed state of each kind, kept per sensor in a streaming query.

A sensor has a value state (its reading with the greatest seq), a list state (all its
temperatures), a map state (readings per whole degree) and a running reduction in a
second value state. New temperatures are appended to the list in blocks, as doubles in a
row; its length stands in the reduction, so a batch costs as much as its own readings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from larkspur.streaming.packed import pack, unpack

PROFILE = ("sensor_id string, readings bigint, last_temperature double, last_ts bigint, list_length bigint, "
           "degree_counts array<struct<degree: bigint, n: bigint>>, sum_temperature double, max_temperature double, "
           "min_temperature double")


class SensorProfileProcessor(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "seq long, ts long, temperature double")
        self.temperatures = handle.getListState("temperatures", "block binary")
        self.degrees = handle.getMapState("degrees", "degree long", "n long")
        self.reduced = handle.getValueState("reduced", "readings long, length long, total double, top double, low double")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        readings, length, total, top, low = self.reduced.get() or (0, 0, None, None, None)
        last = self.last.get()
        counts = {degree: n for (degree,), (n,) in self.degrees.iterator()} if length else {}
        changed = set()
        for batch in map(unpack, rows):
            readings += len(batch)
            usable = batch[np.isfinite(batch["temperature"])]
            if not len(usable):
                continue
            temperature = usable["temperature"]
            self.temperatures.appendValue((temperature.tobytes(),))
            length, total = length + len(usable), (total or 0.0) + float(temperature.sum())
            top = float(temperature.max() if top is None else max(top, temperature.max()))
            low = float(temperature.min() if low is None else min(low, temperature.min()))
            newest = usable[usable["seq"].argmax()]
            if last is None or newest["seq"] > last[0]:
                last = int(newest["seq"]), int(newest["ts"]) if newest["timed"] else None, float(newest["temperature"])
            for degree, n in zip(*(x.tolist() for x in np.unique(np.floor(temperature).astype(int), return_counts=True))):
                counts[degree] = counts.get(degree, 0) + n
                changed.add(degree)
        for degree in changed:
            self.degrees.updateValue((degree,), (counts[degree],))
        self.reduced.update((readings, length, total, top, low))
        if last:
            self.last.update(last)
        _, ts, temperature = last or (None, None, None)
        yield pd.DataFrame({
            "sensor_id": [key[0]], "readings": [readings], "last_temperature": pd.Series([temperature], dtype=float),
            "last_ts": pd.Series([ts], dtype="Int64"), "list_length": [length],
            "degree_counts": [[{"degree": d, "n": n} for d, n in sorted(counts.items())]],
            **{c: pd.Series([x], dtype=float) for c, x in (("sum_temperature", total), ("max_temperature", top),
                                                           ("min_temperature", low))}})

    def close(self) -> None:
        pass


def sensor_profiles_stream(readings: DataFrame) -> DataFrame:
    """Stream of per-sensor profiles, one row per sensor updated in each batch.

    ``readings`` counts all rows; all else covers those with a temperature that is
    neither null, NaN nor infinite. Without any, the list is empty and values are null.
    """
    return pack(readings).groupBy("sensor_id").transformWithStateInPandas(
        SensorProfileProcessor(), PROFILE, "Update", "None")
