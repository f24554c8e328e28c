"""Loading the shop's input tables from a data folder.

Each table is one Parquet file or folder named ``<table>.parquet`` under the
data folder. Column pruning and filter pushdown happen in the Parquet scan, so
callers select only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the inputs that jobs read as streams.
STREAM_SCHEMAS = {
    "sensor_readings": "seq bigint, sensor_id string, ts bigint, temperature double",
    "order_feed": "seq bigint, topic_partition int, arrived_at timestamp, line string",
    "order_payments": ("payment_id bigint, order_id bigint, amount decimal(16,2), channel string, "
                       "paid_at timestamp, arrived_at timestamp"),
    "text_lines": "line_id bigint, source_file string, line_no int, arrived_at timestamp, line string",
    "sale_messages": "msg_id bigint, arrived_at timestamp, payload string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table as a batch DataFrame."""
    return spark.read.parquet(table_path(root, name))


# Bytes of input per micro-batch for each core of the session, so that a batch
# is bounded and keeps the whole cluster busy.
BYTES_PER_CORE = 1 << 30


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream with its declared schema (or the files'
    schema for tables without a declared one).

    A folder of part files is streamed file by file; a single file is picked
    out of its parent folder by name, since a file stream needs a folder. A
    micro-batch takes ``max_files_per_trigger`` files, or ``BYTES_PER_CORE`` for each core.
    """
    path = table_path(root, name)
    batch = spark.read.parquet(path)
    schema = STREAM_SCHEMAS.get(name, batch.schema)
    files = batch.inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BYTES_PER_CORE * spark.sparkContext.defaultParallelism))
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def clicks(actions: DataFrame) -> DataFrame:
    """Product clicks: actions whose click_product_id is set (> -1)."""
    return actions.filter(F.col("click_product_id") > -1)
