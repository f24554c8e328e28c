"""Sorting, positions, top-k and ranks.

A global position (1..n in a total order) is computed without a
single-partition window: the rows are range-sorted across partitions and
tagged with their partition and place in it, the result is materialised once
(so both passes see the same layout), and a tiny table of per-partition counts
gives each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.layout import checkpoint, tasks_for


def _order_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: list[str | Column], name: str = "position",
                  copies: str | None = None, n_rows: int | None = None) -> DataFrame:
    """Add a 1-based gap-free position in ``order`` (which must be a total order).

    With ``copies``, rows may be equal in ``order``, which then holds column names: ``copies``
    tells how many rows are equal to this one, itself included, and ``name`` where they begin.
    With ``n_rows``, the number of rows, a task sorts no more of them when there are more.
    """
    cols = _order_cols(order)
    ordered = (df.repartitionByRange(tasks_for(df, n_rows), *cols).sortWithinPartitions(*cols)
               if n_rows is not None else df.orderBy(*cols))
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    if copies:  # the sort has brought equal rows together, so nothing is shuffled for this
        equal = Window.partitionBy(*order)
        tagged = tagged.withColumns({copies: F.count(F.lit(1)).over(equal), "_mid": F.min("_mid").over(equal)})
    tagged = checkpoint(tagged)
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_part", (F.sum("_cnt").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    joined = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    inner = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return joined.withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + inner + 1).drop("_mid", "_part", "_off")


def top_n(df: DataFrame, order: list[str | Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    Planned as a per-partition top-n and a final merge (TakeOrderedAndProject),
    so only n rows per partition cross the network.
    """
    cols = _order_cols(order)
    head = df.orderBy(*cols).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("bigint"))


def rank_in_group(df: DataFrame, group: str | list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Rank with ties and gaps within each group."""
    groups = [group] if isinstance(group, str) else list(group)
    return df.withColumn(name, F.rank().over(Window.partitionBy(*groups).orderBy(*order)))


def top_k_per_group(df: DataFrame, group: str | list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked ``k`` or better in their group; ties can return more than ``k`` rows."""
    return rank_in_group(df, group, order, name).filter(F.col(name) <= k)
