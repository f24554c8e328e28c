"""Timers that a rising value arms and a fall cancels.

A fall always disarms, so what happens between two falls of a sensor depends on
nothing outside. These runs, not whole sensors, are the unit of work, and a run
passes through its task row by row, whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.running import DEFAULT_CHUNK_WIDTH, chunk_of, previous_value, running
from larkspur.session import ship_package

ALERTS = "sensor_id string, armed_seq long, armed_at long, fired_at long"


def _timers(interval: int, end: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Timers fired over rows sorted by sensor, run and seq; ``end`` is the last event time."""

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, armed = None, None
        for batch in batches:
            fired = []
            for *now, seq, ts, change in batch.itertuples(index=False, name=None):
                if armed and armed[2] + interval <= (ts if now == run else end):
                    fired.append((*armed, armed[2] + interval))
                    armed = None
                if now != run:
                    run, armed = now, None
                if change > 0 and not armed:
                    armed = now[0], seq, ts
                elif change < 0:
                    armed = None
            yield pd.DataFrame(fired, columns=["sensor_id", "armed_seq", "armed_at", "fired_at"])
        if armed and armed[2] + interval <= end:
            yield pd.DataFrame([(*armed, armed[2] + interval)],
                               columns=["sensor_id", "armed_seq", "armed_at", "fired_at"])

    return step


def rising_alerts(readings: DataFrame, interval: int = 10, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Alerts for temperatures that rise and do not fall for ``interval`` seconds of event time.

    Per sensor in ``seq`` order: a timer that is due at or before a row's ts fires
    first; then a rise arms one when none is armed, and a fall cancels it. Timers
    due by the greatest ts fire at the end. Rows without ts or temperature are skipped.
    """
    ship_package(readings.sparkSession)
    rows = readings.filter("ts is not null and temperature is not null")
    end = rows.agg(F.max("ts")).first()[0]
    chunk = chunk_of("seq", chunk_width)
    rows = previous_value(rows, ["sensor_id"], ["seq"], chunk, F.col("temperature"), "before")
    change = F.when(F.col("temperature") > F.col("before"), 1).when(F.col("temperature") < F.col("before"), -1)
    rows = rows.withColumn("change", F.coalesce(change, F.lit(0)))
    rows = running(rows, ["sensor_id"], ["seq"], chunk, (F.col("change") < 0).cast("long"), "sum", "run",
                   include_current=False)
    runs = rows.select("sensor_id", F.coalesce("run", F.lit(0)).alias("run"), "seq", "ts", "change")
    return (runs.repartition("sensor_id", "run").sortWithinPartitions("sensor_id", "run", "seq")
            .mapInPandas(_timers(interval, end), ALERTS))
