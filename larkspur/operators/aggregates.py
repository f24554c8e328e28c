"""Grouped and global aggregates.

All of these use Spark's built-in aggregates, which combine partially before
the shuffle, so a key holding a third of the rows costs one partial row per
task. Where a result is a list per key, values are first counted per
(key, value) and the list is rebuilt from those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.joins import expand_counts


def sorted_values_per_key(df: DataFrame, key: str | list[str], value: str, name: str = "values") -> DataFrame:
    """Per key: every value sorted ascending (repeats kept, nulls last) and the row count.

    Rows are combined to (key, value, count) first, so the shuffle carries one
    row per distinct value and a hot key's list is rebuilt from those counts.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counted = df.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    pair = F.struct(F.col("_v").alias("v"), F.col("_n").alias("n"))
    per_key = counted.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("_v").isNotNull(), pair))).alias("_pairs"),
        F.sum(F.when(F.col("_v").isNull(), F.col("_n")).otherwise(0)).alias("_nulls"),
        F.sum("_n").alias("n"))
    nulls = F.array_repeat(F.lit(None).cast(df.schema[value].dataType), F.col("_nulls").cast("int"))
    return per_key.select(*keys, F.concat(expand_counts(F.col("_pairs")), nulls).alias(name), "n")


def sum_per_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """Sum per key, partial then final."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def max_per_bucket_sum(df: DataFrame, key: str, bucket: Column, value: str, seed: float = 0.0,
                       name: str = "value") -> DataFrame:
    """Per key: sum over the buckets holding the key of max(seed, the bucket's maximum value)."""
    per = df.groupBy(key, bucket.alias("_b")).agg(F.greatest(F.max(value), F.lit(seed)).alias("_m"))
    return per.groupBy(key).agg(F.sum("_m").alias(name))


def seeded_sum_per_key(df: DataFrame, key: str, bucket: Column, value: str, seed: float = 0.0,
                       name: str = "value") -> DataFrame:
    """Per key: sum of values plus ``seed`` once per distinct bucket holding the key."""
    per = df.groupBy(key, bucket.alias("_b")).agg(F.sum(value).alias("_s"))
    return per.groupBy(key).agg((F.sum("_s") + F.lit(seed) * F.count(F.lit(1))).alias(name))


def seeded_fold(df: DataFrame, value: str, n_buckets: int, seed: float) -> DataFrame:
    """Global fold: sum of non-null values + seed x (n_buckets + 1); n = values summed."""
    return df.agg(
        (F.coalesce(F.sum(value), F.lit(0.0)) + F.lit(seed * (n_buckets + 1))).alias("total"),
        F.count(value).alias("n"))


def integer_mean(col: str) -> Column:
    """Mean of an integer column truncated toward zero (sum div count); null when no value."""
    name = "`" + col.replace("`", "``") + "`"
    return F.expr(f"CAST(sum({name}) AS BIGINT) div count({name})")


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Rows per key combination; null is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def merge_count_maps(maps: DataFrame, map_col: str) -> DataFrame:
    """Merge word-to-count maps by adding per word: explode then sum per key."""
    return (maps.select(F.explode(map_col).alias("key", "value"))
            .groupBy("key").agg(F.sum("value").alias("value")))
