"""Aggregates callable from SQL under a name of their own."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_int_mean(spark: SparkSession, name: str = "int_mean") -> None:
    """Register ``name(sum, count)``: a mean truncated toward zero, null when nothing was counted.

    Its arguments are built-in aggregates, so groups are reduced where their rows are.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(total BIGINT, n BIGINT) RETURNS BIGINT "
              f"RETURN CASE WHEN n > 0 THEN total DIV n END")
