"""Running a streaming query over the data present, to completion.

Jobs here use ``trigger(availableNow=True)``: the query processes everything
already available (in bounded micro-batches when the source allows it), then
stops by itself. Progress and state live in the checkpoint folder, so running
the same job again with the same checkpoint resumes after the last committed
batch instead of starting over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def drain(stream: DataFrame, checkpoint: str, *, foreach_batch: Callable[[DataFrame, int], None] | None = None,
          output_mode: str = "append", fmt: str | None = None, path: str | None = None,
          options: dict | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` and wait until it has read all data present, then stop.

    By default the query uses an availableNow trigger. With ``processing_time``
    (for example "1 second") it runs micro-batches on that interval, so
    progress is checkpointed at least that often, until everything present has
    been processed; then it is stopped.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif fmt is not None:
        writer = writer.format(fmt)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
        query = writer.start(path) if path is not None else writer.start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"stream failed: {error}")
        return query
    writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path is not None else writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
    return query


def read_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """What has been written to ``path``; None when nothing has. A folder without
    rows counts as nothing unless ``schema`` is given; other errors are raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``path/batch_id=<id>``, replacing an earlier attempt,
    so a replayed batch leaves one copy."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")
