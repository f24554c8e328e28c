"""Set operations between tables of the same shape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), dfs)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present on both sides."""
    return a.intersect(b)


def subtract_keep_duplicates(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` absent from ``b``, keeping ``a``'s repeats; null equals null.

    [1, 1, 3, 3] minus [3] is [1, 1]: unlike EXCEPT (distinct) and EXCEPT ALL
    (multiset), every copy of a row found in ``b`` is removed and every other
    copy kept.
    """
    cols = a.columns
    right = b.select(*cols).distinct()
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(right[c]) for c in cols])
    return a.join(right, cond, "left_anti")


def zip_by_position(a: DataFrame, a_order: list[str], b: DataFrame, b_order: list[str],
                    a_prefix: str = "a_", b_prefix: str = "b_") -> DataFrame:
    """Pair the i-th row of ``a`` with the i-th row of ``b`` (each in its own order).

    Each side gets a 1-based position from a global ordering (a range
    exchange, no single-partition window), then the sides are equi-joined on
    position. Sides of unequal size raise instead of truncating.
    """
    from larkspur.operators.ranking import with_position
    pa = with_position(a, a_order, "position")
    pb = with_position(b, b_order, "position")
    na, nb = a.count(), b.count()
    if na != nb:
        raise ValueError(f"cannot zip sides of unequal size: {na} and {nb}")
    pa = pa.select("position", *[F.col(c).alias(a_prefix + c) for c in a.columns])
    pb = pb.select("position", *[F.col(c).alias(b_prefix + c) for c in b.columns])
    return pa.join(pb, "position")
