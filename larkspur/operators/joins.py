"""Equi-joins, lookups and co-grouping.

No side is broadcast by hand: the planner does so from known sizes, and
adaptive execution from measured ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _keys(left: DataFrame, right: DataFrame, on: str | list[str], null_safe: bool) -> Column | list[str]:
    names = [on] if isinstance(on, str) else list(on)
    if not null_safe:
        return names
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in names])


def join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner",
         null_safe: bool = False) -> DataFrame:
    """Inner, left or right equi-join. SQL semantics by default: null keys never
    match; ``null_safe=True`` makes null equal to null."""
    cond = _keys(left, right, on, null_safe)
    out = left.join(right, cond, how)
    if null_safe:
        names = [on] if isinstance(on, str) else list(on)
        keep_left = how != "right"
        for k in names:
            merged = F.coalesce(left[k], right[k]) if how in ("left", "right") else (left[k] if keep_left else right[k])
            out = out.withColumn(f"__{k}", merged).drop(left[k]).drop(right[k]).withColumnRenamed(f"__{k}", k)
    return out


def lookup_with_default(facts: DataFrame, dim: DataFrame, on: str, value: str, default) -> DataFrame:
    """Look each fact key up in a keyed table; a miss gives ``default``.

    ``dim`` keys must be unique.
    """
    looked = facts.join(dim, on, "left")
    return looked.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def anti_join_null_safe(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Left rows whose key is absent from the right, keeping repeated left rows;
    null counts as a value (a null key is removed only if the right holds null)."""
    names = [on] if isinstance(on, str) else list(on)
    r = right.select(*names).distinct()
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[k]) for k in names])
    return left.join(r, cond, "left_anti")


def cogroup_lists(a: DataFrame, b: DataFrame, key: str, a_value: str, b_value: str,
                  a_name: str, b_name: str) -> DataFrame:
    """One row per key found on either side with both sides' values as sorted lists.

    Each side is first counted per (key, value), so the shuffle carries one row
    per distinct pair and a hot key's list is built from compact counts; a
    missing side gives an empty list.
    """
    ca = a.groupBy(key, F.col(a_value).alias("_v")).agg(F.count(F.lit(1)).alias("_n")).withColumn("_side", F.lit(0))
    cb = b.groupBy(key, F.col(b_value).alias("_v")).agg(F.count(F.lit(1)).alias("_n")).withColumn("_side", F.lit(1))
    both = ca.unionByName(cb)
    pair = F.struct(F.col("_v").alias("v"), F.col("_n").alias("n"))
    grouped = both.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("_side") == 0, pair))).alias("_a"),
        F.array_sort(F.collect_list(F.when(F.col("_side") == 1, pair))).alias("_b"),
    )
    return grouped.select(key, expand_counts(F.col("_a")).alias(a_name), expand_counts(F.col("_b")).alias(b_name))


def expand_counts(pairs: Column) -> Column:
    """array<struct<v, n>> sorted by v to the list with each v repeated n times."""
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
