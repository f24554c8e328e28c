"""Plain file sinks: text lines, typed columnar records and key-value sequence files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    """One line per row, the column's text unchanged, one part file per partition."""
    df.select(column).write.mode(mode).option("lineSep", "\n").text(path)


def write_typed(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Records with names and types kept (Parquet)."""
    df.write.mode(mode).parquet(path)


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """(text key, long value) pairs as a Hadoop sequence file folder.

    DataFrames have no sequence-file writer, so the typed pairs go to that of the
    JVM's RDDs, one part file per partition. Python's own would store small
    numbers as another type than large ones.
    """
    jvm = df.sparkSession.sparkContext._jvm
    encoders, factory, tag = (jvm.org.apache.spark.sql.Encoders, jvm.org.apache.spark.WritableFactory,
                              jvm.scala.reflect.ClassTag)
    pairs = df.select(F.col(key).cast("string").alias("_1"), F.col(value).cast("bigint").alias("_2"))
    typed = getattr(pairs._jdf, "as")(encoders.tuple(encoders.STRING(), encoders.LONG())).rdd()
    of = lambda name: tag.apply(jvm.java.lang.Class.forName(name))
    jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        typed, of("java.lang.String"), of("java.lang.Long"), factory.stringWritableFactory(),
        factory.longWritableFactory()).saveAsSequenceFile(path, jvm.scala.Option.empty())
