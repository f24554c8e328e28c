"""User code run on the data where built-in expressions cannot express it.

``map_with_setup`` runs a pandas function over each partition's batches with
a per-task set-up and tear-down (a connection, a model); ``flat_map`` emits
any number of rows per input row through a pandas function. Both exchange
Arrow batches with the JVM, never single rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from larkspur.session import ship_package


def map_with_setup(df: DataFrame, fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str,
                   setup: Callable[[], object] = lambda: None,
                   teardown: Callable[[object], None] = lambda resource: None) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every batch; ``setup`` runs once per task
    and ``teardown`` always runs at the end, also when ``fn`` fails."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            teardown(resource)

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable[[pd.Series], list], input_col: str, output_col: str,
             output_type: str, keep: list[str] | None = None) -> DataFrame:
    """Emit one row per element of ``fn(row[input_col])`` with the ``keep`` columns copied."""
    keep = list(keep or [])
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep] + [f"`{output_col}` {output_type}"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[input_col].map(fn)
            out = batch[keep].assign(**{output_col: values}).explode(output_col)
            yield out[out[output_col].notna()] if len(out) else out

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)
