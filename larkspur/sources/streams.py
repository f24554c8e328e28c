"""Stream sources: spooled files, sockets and Kafka topics.

Only file sources are exercised here; socket and Kafka readers need a
server (and the Kafka connector on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spooled_files(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Files dropped into a folder, read in arrival order; ``files_per_batch=1``
    processes one queued file per micro-batch, None drains all that are queued."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (not replayable: for trying things out only)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def kafka_values(spark: SparkSession, servers: str, topic: str, group: str | None = None,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Topic messages as (value text, partition, offset, timestamp), from ``starting_offsets``."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group:
        reader = reader.option("kafka.group.id", group)
    return reader.load().select(F.col("value").cast("string").alias("value"), "partition", "offset", "timestamp")
