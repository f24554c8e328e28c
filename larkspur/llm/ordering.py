"""Dealing a table out by ranges of its id, without sampling whole rows."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_range(df: DataFrame, id_col: str, n: int, name: str) -> DataFrame:
    """Add ``name``: the number (0 to ``n`` - 1) of the id range a row belongs to.

    Ranges hold about equally many rows and follow the order of ids; equal ids
    share a range and null ids belong to the first. Only the id column is read
    to find the limits.
    """
    shares = [i / n for i in range(1, n)]
    limits = df.agg(F.percentile_approx(id_col, shares, 10 * n)).head()[0] if shares else []
    if not limits:
        return df.withColumn(name, F.lit(0))
    splits = [float("-inf"), *sorted({float(x) for x in limits}), float("inf")]
    key = f"{name}_key"
    keyed = df.withColumn(key, F.coalesce(F.col(id_col).cast("double"), F.lit(float("-inf"))))
    return (Bucketizer(splits=splits, inputCol=key, outputCol=name).transform(keyed)
            .withColumn(name, F.col(name).cast("int")).drop(key))


def deal_by_range(df: DataFrame, name: str, n: int, *order: str) -> DataFrame:
    """Put each range (see ``with_range``) into the partition of its number, sorted."""
    return df.repartitionById(n, F.col(name)).sortWithinPartitions(*order)
