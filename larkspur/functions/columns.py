"""Column helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    Parsers derive many fields from one parsed value (a split line, a parsed
    JSON document). A plain projection would let the optimizer inline the
    parse into every field and into pushed-down filters, parsing the same text
    many times. A one-element ``explode`` (a generator) is a boundary the
    optimizer does not inline across, so the parse runs once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
