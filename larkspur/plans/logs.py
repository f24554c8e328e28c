"""Access-log jobs: request paths, hourly hits, day filters and top paths.

A log line is space-separated: ``ip - - dd/MM/yyyy:HH:mm:ss +0000 METHOD path``.
Fields are taken by position after splitting on single spaces, exactly as
the lines were written (doubled spaces shift the fields).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import with_column_once
from larkspur.functions.text import split_keep_inner
from larkspur.operators.ranking import top_n
from larkspur.tables import read_table

TIME_FIELD, URL_FIELD = 3, 6


def log_fields(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "access_log").select("line_id", "line")
    return with_column_once(log, split_keep_inner(F.col("line"), " "), "fields")


def urls(fields: DataFrame) -> DataFrame:
    return fields.filter(F.size("fields") > URL_FIELD).select("line_id", F.get("fields", URL_FIELD).alias("url"))


def log_urls(spark: SparkSession, root: str) -> DataFrame:
    """The request path (field 6) of every line with at least seven fields."""
    return urls(log_fields(spark, root))


def log_hourly_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits per two-digit hour of day, all dates pooled; unparseable times skipped."""
    t = F.try_to_timestamp(F.concat(F.get("fields", TIME_FIELD), F.lit(" +0000")),
                           F.lit("dd/MM/yyyy:HH:mm:ss Z"))
    hits = log_fields(spark, root).select(t.alias("t"), F.get("fields", TIME_FIELD).alias("f")).filter(
        F.col("t").isNotNull())
    # The hour is read from the validated text itself, so it does not depend on the session zone.
    return hits.groupBy(F.substring("f", 12, 2).alias("hour")).agg(F.count(F.lit(1)).alias("hits"))


def log_day_filter(spark: SparkSession, root: str, day: str = "12/01/2024") -> DataFrame:
    """Whole lines whose time field (field 3) starts with ``day``."""
    f = log_fields(spark, root)
    return f.filter(F.get("fields", TIME_FIELD).startswith(day)).select("line_id", "line")


def top_urls(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n most requested paths, by hits descending then path."""
    counts = urls(log_fields(spark, root)).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return top_n(counts, [F.col("hits").desc(), F.col("url")], n).select("position", "url", "hits")
