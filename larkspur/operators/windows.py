"""Event-time windows over epoch-second columns.

Window bounds are computed with integer arithmetic on epoch seconds, so they
do not depend on the session time zone. Tumbling and sliding windows are
narrow projections (a row maps to the windows containing it) followed by an
ordinary grouped aggregate with a partial phase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumbling_start(ts: Column, size: int, offset: int = 0) -> Column:
    """Start (epoch seconds) of the window [s, s+size) holding ``ts``; windows start at offset + k*size."""
    return F.floor((ts - F.lit(offset)) / F.lit(size)) * F.lit(size) + F.lit(offset)


def sliding_starts(ts: Column, size: int, slide: int) -> Column:
    """Starts of every window [s, s+size), s a multiple of ``slide``, that holds ``ts``."""
    last = F.floor(ts / F.lit(slide)) * F.lit(slide)
    n = -(-size // slide)
    candidates = F.array(*[last - F.lit(k * slide) for k in range(n)])
    return F.filter(candidates, lambda s: s + F.lit(size) > ts)


def window_bounds(start_seconds: Column, size: int) -> list[Column]:
    return [F.timestamp_seconds(start_seconds).alias("window_start"),
            F.timestamp_seconds(start_seconds + F.lit(size)).alias("window_end")]


def with_event_time(df: DataFrame, epoch_col: str, unit: str = "seconds", disorder_seconds: float | None = 3.0,
                    name: str = "event_time") -> DataFrame:
    """Add ``name`` (a timestamp from epoch seconds or milliseconds) and, for a
    stream, a watermark that trails the greatest event time by the disorder
    bound. ``disorder_seconds=0`` suits input already in event-time order (equal
    times are not late); None adds no watermark."""
    c = F.col(epoch_col)
    ts = F.timestamp_seconds(c) if unit == "seconds" else F.timestamp_millis(c)
    out = df.withColumn(name, ts)
    if disorder_seconds is None:
        return out
    delay = f"{int(disorder_seconds * 1000) or 1} milliseconds"
    return out.withWatermark(name, delay)
