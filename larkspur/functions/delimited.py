"""Typed records from delimited text by field position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions.columns import with_column_once
from larkspur.functions.text import split_keep_inner


def parse_delimited(df: DataFrame, line_col: str, delimiter: str, spec: dict[str, tuple[int, str]],
                    expected_fields: int | None = None) -> DataFrame:
    """Add one typed column per ``spec`` entry ``name -> (position, sql_type)``.

    The line is split once (no quoting, trailing empty fields dropped); a field
    that is missing or does not convert gives null rather than failing the job.
    With ``expected_fields``, ``field_count_ok`` tells whether the count matched.
    """
    tmp = "_fields"
    out = with_column_once(df, split_keep_inner(F.col(line_col), delimiter), tmp)
    cols: dict[str, Column] = {}
    for name, (pos, sql_type) in spec.items():
        raw = F.get(F.col(tmp), pos)
        cols[name] = raw if sql_type == "string" else raw.try_cast(sql_type)
    if expected_fields is not None:
        cols["field_count_ok"] = F.size(F.col(tmp)) == expected_fields
    return out.withColumns(cols).drop(tmp)
