"""Deterministic lateness labels for event-time windows.

For rows in arrival order, the watermark seen by a row is the greatest event
time among all earlier arrivals minus the allowed disorder. A row whose
window ended at or before ``watermark - lateness`` is too late. The watermark
is a global running maximum, computed chunk by chunk over the arrival order
(see ``running``), so no single task sees the whole stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.running import DEFAULT_CHUNK_WIDTH, chunk_of, running
from larkspur.operators.windows import tumbling_start


def label_lateness(df: DataFrame, seq: str, ts: str, size: int, disorder: int, lateness: int,
                   chunk_width: int = DEFAULT_CHUNK_WIDTH, prior: Column | None = None) -> DataFrame:
    """Add window_start, window_end (epoch seconds), wm and ``too_late``.

    Rows with a null ``ts`` must be removed first. A row is too late iff an
    earlier row exists and wm >= window_end + lateness. ``prior`` is the
    greatest ts of all rows in earlier chunks, where the caller knows it;
    null where there are none.
    """
    with_max = running(df, [], [seq], chunk_of(seq, chunk_width), F.col(ts), "max", "_prev_max",
                       include_current=False, before=prior)
    start = tumbling_start(F.col(ts), size)
    return (with_max
            .withColumn("window_start", start)
            .withColumn("window_end", start + F.lit(size))
            .withColumn("wm", F.col("_prev_max") - F.lit(disorder))
            .withColumn("too_late", F.coalesce(F.col("wm") >= F.col("window_end") + F.lit(lateness), F.lit(False)))
            .drop("_prev_max"))
