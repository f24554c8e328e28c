"""Running aggregates per key in a given order, without one task per key.

A key's rows are cut into chunks of the ordering column (``chunk`` must not
decrease along the order). Each chunk runs its own window; a small table with
one summary row per (key, chunk) carries what came before, and the two are
combined. A key holding a third of the table is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a chunk in units of the ordering column.
DEFAULT_CHUNK_WIDTH = 1 << 24


def chunk_of(col: str | Column, width: int = DEFAULT_CHUNK_WIDTH) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width))


def _windows(keys: list[str], order: list[Column], include_current: bool):
    end = Window.currentRow if include_current else -1
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    across = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return within, across


def running(df: DataFrame, keys: list[str], order: list[str | Column], chunk: Column, value: Column,
            how: str, name: str, include_current: bool = True, before: Column | None = None) -> DataFrame:
    """Add ``name`` = min, max or sum of ``value`` over the key's rows up to this one
    (or strictly before it when ``include_current`` is false).

    ``before`` is the same over all earlier chunks of the key, null where there are none.
    Where it is known, the rows are not read a second time to find it.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    agg = {"min": F.min, "max": F.max, "sum": F.sum}[how]
    base = df.withColumn("_chunk", chunk).withColumn("_val", value)
    within_w, across_w = _windows(keys, order_cols, include_current)
    out = base.withColumn("_within", agg("_val").over(within_w))
    if before is not None:
        out = out.withColumn("_prev", before)
    else:
        summary = base.groupBy(*keys, "_chunk").agg(agg("_val").alias("_csum"))
        prefix = summary.select(*keys, "_chunk", agg("_csum").over(across_w).alias("_prev"))
        out = out.join(prefix, [*keys, "_chunk"])
    if how == "min":
        combined = F.least(F.col("_within"), F.col("_prev"))
    elif how == "max":
        combined = F.greatest(F.col("_within"), F.col("_prev"))
    else:
        combined = F.when(F.col("_within").isNull() & F.col("_prev").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_prev"), F.lit(0)))
    return out.withColumn(name, combined).drop("_chunk", "_val", "_within", "_prev")


def previous_value(df: DataFrame, keys: list[str], order: list[str | Column], chunk: Column,
                   value: Column, name: str) -> DataFrame:
    """Add ``name`` = ``value`` of the key's previous row in ``order`` (null for the first)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    base = df.withColumn("_chunk", chunk).withColumn("_val", value).withColumn("_ord", F.struct(*order_cols))
    w_in = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
    summary = base.groupBy(*keys, "_chunk").agg(F.max_by("_val", "_ord").alias("_last"))
    prefix = summary.select(*keys, "_chunk", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_chunk")).alias("_prev_chunk_last"))
    out = (base.withColumn("_lag", F.lag("_val").over(w_in))
           .withColumn("_first", F.row_number().over(w_in) == 1)
           .join(prefix, [*keys, "_chunk"]))
    prev = F.when(F.col("_first"), F.col("_prev_chunk_last")).otherwise(F.col("_lag"))
    return out.withColumn(name, prev).drop("_chunk", "_val", "_ord", "_lag", "_first", "_prev_chunk_last")
