"""Exact duplicate texts, with the most frequent ones handled apart.

Copies of one text may be a large share of all rows, and a shuffle by digest
would send them to a single task. A frequent-items count (Misra-Gries) names
every digest above a share of the rows; their true counts are taken, and that
short list is broadcast, so their rows are decided where they are. Only the
other digests, whose groups are small, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.workers import numbered_rows
from larkspur.operators.layout import checkpoint
from larkspur.session import work_dir
from larkspur.tables import read_table

# A digest with this share of all rows is sure to be found; at most 1 / SHARE are kept apart.
SHARE = 0.001


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id and the SHA-256 of the unchanged text (hexadecimal); null counts as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"))


def _stays(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                       "text_sha256")


def duplicate_groups(digests: DataFrame, share: float = SHARE) -> DataFrame:
    """Per row of ``digests`` (doc_id, text_sha256): the id that stays of its group
    (the largest), the group's size and whether this row is kept.

    A null id stays only where all ids of its group are null. Rows that repeat
    an id and its text count in the size and stay or go together.
    ``digests`` is read several times and should be a written table.
    """
    frequent = digests.stat.freqItems(["text_sha256"], share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    # The count may name digests that are not frequent; the true sizes tell. At most 1 / share rows,
    # taken once: another run of the count could name others, and both branches must agree.
    winners = checkpoint(digests.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256")
                         .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
       .filter("group_size > 1"))
    heavy = digests.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    light = (digests.join(F.broadcast(winners), "text_sha256", "left_anti")
             .withColumn("keep_id", F.max("doc_id").over(group))
             .withColumn("group_size", F.count(F.lit(1)).over(group)))
    return _stays(heavy).unionByName(_stays(light))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``duplicate_groups`` of a table of documents; each text is read and hashed once."""
    folder = work_dir(docs.sparkSession, "exact-duplicates")
    text_digests(docs, id_col, text_col).write.parquet(folder)
    return duplicate_groups(docs.sparkSession.read.parquet(folder))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one row of each text: that of the largest id.
    Rows are told apart even where they repeat both id and text."""
    rows, row = numbered_rows(docs, "exact-duplicate-rows")
    folder = work_dir(docs.sparkSession, "exact-duplicates")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    (rows.select(F.struct(F.col(id_col).cast("long").alias("id"), F.col(row).alias("row")).alias("doc_id"),
                 F.sha2(text, 256).alias("text_sha256")).write.parquet(folder))
    gone = duplicate_groups(docs.sparkSession.read.parquet(folder)).filter(~F.col("kept"))
    return rows.join(gone.select(F.col("doc_id.row").alias(row)), row, "left_anti").select(docs.columns)


def document_exact_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Groups of ``documents`` with equal texts."""
    return exact_duplicates(read_table(spark, data, "documents"))
