"""Buckets, partition layout, caching and lineage cuts.

Operations that a partition-at-a-time program expresses through physical
partitions take an explicit bucket column here, so their results do not
depend on how Spark happens to split the data. Passing
``spark_partition_id()`` as the bucket gives the physical behaviour.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a task gets where their number is known.
ROWS_PER_TASK = 1 << 20


def bucket_of(col: str | Column, n_buckets: int) -> Column:
    """Non-negative bucket number ``col mod n_buckets``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(c, F.lit(n_buckets))


def bucket_max(df: DataFrame, bucket: Column, value: str) -> DataFrame:
    """Per bucket: greatest non-null value and row count."""
    return df.groupBy(bucket.alias("bucket")).agg(
        F.max(value).alias(f"max_{value}"), F.count(F.lit(1)).alias("n"))


def bucket_select(df: DataFrame, bucket: Column, index: int) -> DataFrame:
    """Rows of one bucket."""
    return df.filter(bucket == index)


def bucket_arrays_max_sum(df: DataFrame, bucket: Column, value: str) -> DataFrame:
    """Sum over buckets of each bucket's greatest value, and the number of buckets used.

    Each bucket's maximum is a partial aggregate, so the per-bucket list is
    never materialised: the max of a bucket's list equals the bucket's max.
    """
    per = df.filter(F.col(value).isNotNull()).groupBy(bucket.alias("_b")).agg(F.max(value).alias("_m"))
    return per.agg(F.sum("_m").alias("total"), F.count(F.lit(1)).alias("n_buckets_used"))


def resize(df: DataFrame, n: int, shuffle: bool) -> DataFrame:
    """Change the partition count: ``coalesce`` (no shuffle, can only shrink) or ``repartition``."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def tasks_for(df: DataFrame, n_rows: int) -> int:
    """Tasks that the ``n_rows`` rows of ``df`` need: more rows take more tasks, not larger ones."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))


def gather(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Bring the ``n_rows`` rows of ``df`` together by ``keys``, in as many tasks as they need:
    one that groups its rows next takes no more memory when there are more of them."""
    return df.repartition(tasks_for(df, n_rows), *keys)


def hash_partition(df: DataFrame, n: int, key: str, column: str = "p") -> DataFrame:
    """Number ``n`` partitions by the hash of ``key``, so that equal keys share one, as ``column``."""
    return df.withColumn(column, F.pmod(F.hash(F.col(key)), F.lit(n)).cast("int"))


def write_partitioned_by(df: DataFrame, path: str, column: str, mode: str = "overwrite") -> None:
    """Write one output folder per value of ``column``. Rows are first gathered by
    that column, so each task writes few folders; a large value is split over
    several tasks, and its folder holds a file of each."""
    df.hint("rebalance", column).write.mode(mode).partitionBy(column).parquet(path)


def cache(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep a result for reuse, spilling to disk when memory is short."""
    return df.persist(level)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its lineage.

    The result survives the loss of an executor, unlike a local checkpoint.
    """
    from larkspur.session import shared_folder
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
