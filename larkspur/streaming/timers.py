"""Per-key event-time timers in a stream.

Each reading registers a timer for its sensor at its event time plus a
delay; a timer registered several times is one timer, whose registration
count is kept in map state. Spark fires a timer once the watermark (the
greatest event time seen, with no extra delay) passes it, and the processor
emits (sensor_id, fire_at, n_registrations) and forgets the count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from larkspur.session import ship_package

TIMER_OUTPUT = "sensor_id string, fire_at long, n_registrations long"


class SensorTimerProcessor(StatefulProcessor):
    def __init__(self, delay_seconds: int):
        self.delay = delay_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.registrations = handle.getMapState("registrations", "fire_at long", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        counts: dict[int, int] = {}
        for batch in rows:
            for ts in batch["ts"].tolist():
                fire = int(ts) + self.delay
                counts[fire] = counts.get(fire, 0) + 1
        for fire, n in counts.items():
            old = self.registrations.getValue((fire,))
            if old is None:
                self.handle.registerTimer(fire * 1000)
            self.registrations.updateValue((fire,), ((old[0] if old else 0) + n,))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fire = expiredTimerInfo.getExpiryTimeInMs() // 1000
        n = self.registrations.getValue((fire,))
        self.registrations.removeKey((fire,))
        yield pd.DataFrame([{"sensor_id": key[0], "fire_at": fire, "n_registrations": n[0] if n else 0}])

    def close(self) -> None:
        pass


def timer_fires_stream(readings: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Stream of fired timers; the watermark is the greatest event time seen."""
    ship_package(readings.sparkSession)
    rows = (readings.filter(F.col("ts").isNotNull()).select("sensor_id", "ts")
            .withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", "0 seconds"))
    return rows.groupBy("sensor_id").transformWithStateInPandas(
        SensorTimerProcessor(delay_seconds), TIMER_OUTPUT, "Append", "EventTime")
