"""Registering input tables in a named catalog database.

Tables are registered as external tables over the existing Parquet files, so
registration copies no data, whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.tables import table_path


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_tables(spark: SparkSession, root: str, database: str, names: list[str]) -> None:
    """Create ``database`` if missing and (re)point each table in it at ``root``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    for name in names:
        qualified = f"{_quote(database)}.{_quote(name)}"
        path = table_path(root, name).replace("'", "\\'")
        if spark.catalog.tableExists(name, database):
            kind = spark.catalog.getTable(f"{database}.{name}").tableType
            if kind != "EXTERNAL":
                raise ValueError(f"{database}.{name} exists as a {kind} table; refusing to replace it")
            # Dropping an external table removes only its catalog entry, never its files.
            spark.sql(f"DROP TABLE {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet OPTIONS (path '{path}')")


def use_database(spark: SparkSession, database: str) -> None:
    spark.catalog.setCurrentDatabase(database)


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """One row per table listed in ``database``: database, table_name, n_rows.

    Each count is a distributed aggregate over the table read back through the
    catalog; only the table list comes from the catalog itself.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    parts = [spark.table(f"{_quote(database)}.{_quote(n)}")
             .agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(database).alias("database"), F.lit(n.lower()).alias("table_name"), "n_rows")
             for n in names]
    if not parts:
        return spark.createDataFrame([], "database string, table_name string, n_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
