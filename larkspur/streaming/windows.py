"""The sensor window job as a stream: event-time windows with bounded disorder,
allowed lateness, re-emission of updated windows and a late side output.

Whether a reading is too late depends on the greatest event time among readings with
smaller ``seq``. Readings are kept in blocks of ``seq``, and an index holds each block's
greatest event time. A batch judges the blocks it brings readings for, and those whose
preceding blocks have a new greatest time because files came out of order. What it finds
for a block replaces what an earlier batch found. In order, that is the newest block.
Every output is written per batch id, so a replayed batch gives the same files, and a
restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.lateness import label_lateness
from larkspur.operators.running import chunk_of
from larkspur.operators.windows import tumbling_start, window_bounds
from larkspur.streaming.runner import drain, read_written, write_batch

# Width of a block in units of ``seq``.
BLOCK_WIDTH = 1 << 24

# Declared, so that a batch without accepted readings reads as an empty table.
READINGS = "seq bigint, sensor_id string, ts bigint, temperature double, batch_id bigint, block bigint"
MARKS = "block bigint, hour bigint, high bigint, batch_id bigint"
JUDGED = "block bigint, prior bigint, batch_id bigint"
PARTIALS = ("block bigint, sensor_id string, window_start bigint, min_temperature double, last_seq bigint, "
            "last_ts bigint, n bigint, touched boolean, batch_id bigint, hour bigint")
LATE = "seq bigint, sensor_id string, ts bigint, temperature double, window_end bigint, wm bigint, batch_id bigint"
WINDOW = ["sensor_id", "window_start"]


def hour_of(window_start: Column) -> Column:
    return F.floor(window_start / 3600).cast("bigint")


def combine_partials(partials: DataFrame) -> DataFrame:
    """Windows from the partial aggregates of their blocks: min, last by seq, count, and
    whether a batch touched one."""
    return partials.groupBy(*WINDOW).agg(
        F.min("min_temperature").alias("min_temperature"), F.max_by("last_ts", "last_seq").alias("last_ts"),
        F.sum("n").alias("n"), F.bool_or("touched").alias("touched"))


def blocks_to_judge(marks: list[tuple[int, int, int]], batch_id: int) -> list[tuple[int, int | None]]:
    """Blocks that a batch has to judge, each with the greatest event time of those before it.

    ``marks`` has (block, greatest event time, batch) of this and all earlier batches.
    """
    before: dict[int, int] = {}
    now: dict[int, int] = {}
    for block, high, batch in marks:
        for known in (now, before) if batch < batch_id else (now,):
            known[block] = max(high, known.get(block, high))
    arrived = {block for block, _, batch in marks if batch == batch_id}
    out, old, new = [], None, None
    for block in sorted(now):
        if block in arrived or old != new:
            out.append((block, new))
        new = now[block] if new is None else max(new, now[block])
        if block in before:
            old = before[block] if old is None else max(old, before[block])
    return out


def windowed_min_stream(spark: SparkSession, readings: DataFrame, base: str, checkpoint: str, size: int = 15,
                        disorder: int = 3, lateness: int = 60, width: int = BLOCK_WIDTH) -> DataFrame:
    """Run the window job over a stream of readings; returns the final windows.

    Outputs under ``base``: ``updates`` (windows re-emitted by each batch; ``n`` is 0 where
    nothing is left of one) and ``late`` (too-late readings, each once). The rest is
    the job's own: ``readings``, ``marks`` (the index), ``judged`` and ``partials``.
    """
    kept, marks, judged, partials, updates, late = (
        f"{base}/{name}" for name in ("readings", "marks", "judged", "partials", "updates", "late"))

    def current(upto: int | None = None, hours: list[int] | None = None) -> DataFrame:
        """Partials of each block from the batch that judged it last."""
        found, by = spark.read.schema(PARTIALS).parquet(partials), spark.read.schema(JUDGED).parquet(judged)
        if upto is not None:
            found, by = found.filter(F.col("hour").isin(hours) & (F.col("batch_id") <= upto)), by.filter(
                F.col("batch_id") <= upto)
        return found.join(by.groupBy("block").agg(F.max("batch_id").alias("batch_id")), ["block", "batch_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter("ts is not null").withColumn("block", chunk_of("seq", width))
        (rows.hint("rebalance", "block").write.mode("overwrite").partitionBy("block")
         .parquet(f"{kept}/batch_id={batch_id}"))
        arrived = spark.read.schema(READINGS).parquet(kept).filter(F.col("batch_id") == batch_id)
        hour = hour_of(tumbling_start(F.col("ts"), size)).alias("hour")
        write_batch(arrived.groupBy("block", hour).agg(F.max("ts").alias("high")), marks, batch_id)
        known = spark.read.schema(MARKS).parquet(marks).filter(F.col("batch_id") <= batch_id)
        highs = known.groupBy("block", "batch_id").agg(F.max("high").alias("high")).select("block", "high", "batch_id")
        todo = blocks_to_judge([tuple(r) for r in highs.collect()], batch_id)
        priors = spark.createDataFrame(todo, "block bigint, prior bigint")
        write_batch(priors, judged, batch_id)

        rows = spark.read.schema(READINGS).parquet(kept).filter(
            F.col("block").isin([b for b, _ in todo]) & (F.col("batch_id") <= batch_id))
        # There is one prior per block, and the driver holds them all, so no reading has to move to its prior.
        labelled = label_lateness(rows.join(F.broadcast(priors), "block"), "seq", "ts", size, disorder, lateness,
                                  width, prior=F.col("prior")).drop("prior").persist()
        too_late = labelled.filter("too_late").select(
            "seq", "sensor_id", "ts", "temperature", F.col("window_end").cast("bigint"), F.col("wm").cast("bigint"))
        told = read_written(spark, late, LATE)
        if told is not None:  # earlier readings can only make a reading later, never less late
            too_late = too_late.join(told.filter(F.col("batch_id") < batch_id).select("seq"), "seq", "left_anti")
        write_batch(too_late, late, batch_id)
        # A window that the batch brought readings for is touched, also if all of them are too late.
        in_time = F.when(~F.col("too_late"), F.col("seq"))
        part = (labelled.groupBy("block", *WINDOW)
                .agg(F.min(F.when(~F.col("too_late"), F.col("temperature"))).alias("min_temperature"),
                     F.max(in_time).alias("last_seq"), F.max_by("ts", in_time).alias("last_ts"),
                     F.count(in_time).alias("n"), F.bool_or(F.col("batch_id") == batch_id).alias("touched")))
        # Partials are partitioned by the hour of their window, so re-emitting the
        # windows a batch touched reads only those hours' partials. Busy hours take several tasks.
        (part.withColumn("hour", hour_of(F.col("window_start"))).hint("rebalance", "hour")
         .write.mode("overwrite").partitionBy("hour").parquet(f"{partials}/batch_id={batch_id}"))
        hours = [r[0] for r in known.filter(F.col("batch_id") == batch_id).select("hour").distinct().collect()]
        by_this_batch = F.col("touched") & (F.col("batch_id") == batch_id)
        emitted = combine_partials(current(batch_id, hours).withColumn("touched", by_this_batch)).filter("touched")
        write_batch(emitted.select("sensor_id", *window_bounds(F.col("window_start"), size), "min_temperature",
                                   "last_ts", "n"), updates, batch_id)
        labelled.unpersist()

    drain(readings, checkpoint, foreach_batch=per_batch)
    return combine_partials(current().filter("n > 0")).select(
        "sensor_id", *window_bounds(F.col("window_start"), size), "min_temperature", "last_ts", "n")
