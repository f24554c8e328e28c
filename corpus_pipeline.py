"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and works on what the stage before
has kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.exact_dedup import without_exact_duplicates
from larkspur.llm.near_dedup import without_near_duplicates
from larkspur.llm.packing import pack
from larkspur.llm.pii import redact
from larkspur.llm.quality import good_documents
from larkspur.llm.tokens import default_tokenizer
from larkspur.session import work_dir
from larkspur.tables import read_table


def drop_bad(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """One document of each text."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Texts with personal data replaced by its kind; ``n_chars`` follows the text."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Each document's place in training sequences of at most 4096 tokens."""
    return pack(docs, default_tokenizer(), end_id=1)


STAGES = [
    ("quality classifier", drop_bad),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data``; each one's result is written
    to the shared folder and read again as the next one's input."""
    folder, docs = work_dir(spark, "corpus"), read_table(spark, data, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
