"""Streaming jobs over sensor readings and text lines.

Every job reads its table as a stream, runs with an availableNow trigger and
a checkpoint, writes its sink(s) and returns the sink's final content. Sinks
that receive absolute values per key (upserts, hashes, metric keys) or write
per batch id make a replayed batch harmless; file sinks use Spark's own
exactly-once commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.numbers import double_text
from larkspur.functions.text import split_non_empty
from larkspur.operators.running import DEFAULT_CHUNK_WIDTH
from larkspur.plans.sensors import READING_COLUMNS, reading_text, running_min_latest, split_side_output
from larkspur.session import work_dir
from larkspur.sinks.keyvalue import TableStore
from larkspur.sinks.merge import MergeLog
from larkspur.streaming.ordered import JUMPS, TIMERS, jump_alert_changes, rising_alert_changes
from larkspur.streaming.runner import drain, read_written, write_batch
from larkspur.tables import STREAM_SCHEMAS, read_table_stream, table_path

SENSOR_TABLE = "sensor_temp"
WORD_COUNT_SCHEMA = "word string, n bigint"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _base(spark: SparkSession, job: str, output: str | None) -> str:
    return output or work_dir(spark, job)


def sensor_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, root, "sensor_readings", max_files_per_trigger).select(*READING_COLUMNS)


# --- latest value per sensor ------------------------------------------------------------

def latest_per_sensor_stream(readings: DataFrame) -> DataFrame:
    """Update-mode aggregate: each sensor's temperature from its greatest seq so far."""
    last = F.max_by(F.struct("seq", "temperature"), "seq")
    return (readings.filter(F.col("temperature").isNotNull()).groupBy("sensor_id")
            .agg(last.alias("_l")).select(F.col("sensor_id").alias("id"), F.col("_l.seq").alias("seq"),
                                          F.col("_l.temperature").alias("temp")))


def sensor_latest_upsert(spark: SparkSession, root: str, url: str | None = None, properties: dict | None = None,
                         checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Keep table ``sensor_temp`` (id, temp) with each sensor's latest temperature.

    After each batch the changed sensors are merged into the table over JDBC:
    matched ids are updated, new ids inserted, in one MERGE. Values are absolute
    (the latest by seq, kept in the stream's state), so replaying a batch
    leaves the table unchanged. Without ``url`` an embedded Derby database in
    the job's folder is used (visible to this process only).
    """
    from larkspur.sources.jdbc import embedded_derby_url, execute, read_whole_table, table_exists, upsert_by_key
    base = _base(spark, "sensor_latest_upsert", output)
    if url is None:
        url = embedded_derby_url(base)
    props = dict(properties or {})
    if not table_exists(spark, url, SENSOR_TABLE, props):
        execute(spark, url, props,
                [f"CREATE TABLE {SENSOR_TABLE} (id VARCHAR(256) PRIMARY KEY, seq BIGINT, temp DOUBLE PRECISION)"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, url, SENSOR_TABLE, "id", props, newer="seq",
                      column_types="id VARCHAR(256)")

    drain(latest_per_sensor_stream(sensor_stream(spark, root)), checkpoint or f"{base}/checkpoint",
          foreach_batch=upsert, output_mode="update")
    table = read_whole_table(spark, url, SENSOR_TABLE, props)
    return table.select("id", "temp")


def sensor_latest_hash(spark: SparkSession, root: str, store=None, checkpoint: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Keep the latest temperature per sensor as fields of the hash ``sensor_temp``.

    After each batch the changed sensors' latest values (as shortest
    round-trip text) are set in the key-value store. ``store`` may be a
    ``RedisStore``; a ``TableStore`` in the job's folder always keeps the same
    values, and its final content is returned.
    """
    base = _base(spark, "sensor_latest_hash", output)
    table_store = TableStore(spark, f"{base}/hash")

    def hset(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select(F.col("id").alias("field"), double_text("temp").alias("value"))
        for target in filter(None, (table_store, store)):
            target.write(pairs, batch_id, hash_key=SENSOR_TABLE)

    drain(latest_per_sensor_stream(sensor_stream(spark, root)), checkpoint or f"{base}/checkpoint",
          foreach_batch=hset, output_mode="update")
    return table_store.read()


def sensor_topic_publish(spark: SparkSession, root: str, kafka_servers: str | None = None,
                         topic: str = "sensor", checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Publish each reading's text form as one message value with no key.

    With ``kafka_servers`` the stream is written to Kafka; otherwise the topic
    is a folder written by the exactly-once file sink, returned as (seq, value).
    """
    base = _base(spark, "sensor_topic_publish", output)
    messages = reading_text(sensor_stream(spark, root))
    cp = checkpoint or f"{base}/checkpoint"
    if kafka_servers:
        drain(messages.select("value"), cp, fmt="kafka",
              options={"kafka.bootstrap.servers": kafka_servers, "topic": topic})
        return messages
    drain(messages, cp, fmt="parquet", path=f"{base}/topic_{topic}")
    return spark.read.parquet(f"{base}/topic_{topic}")


def sensor_file_sink(spark: SparkSession, root: str, checkpoint: str | None = None,
                     output: str | None = None) -> DataFrame:
    """Append each reading as one text line to part files in a folder.

    The file sink commits each batch in its log, so a restart from the
    checkpoint neither duplicates nor loses a line. Returns the folder's lines.
    """
    base = _base(spark, "sensor_file_sink", output)
    lines = reading_text(sensor_stream(spark, root)).select("value")
    drain(lines, checkpoint or f"{base}/checkpoint", fmt="text", path=f"{base}/lines")
    return spark.read.text(f"{base}/lines").select(F.col("value").alias("line"))


def sensor_side_output(spark: SparkSession, root: str, threshold: float = 30.0, checkpoint: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Readings above ``threshold`` to the main output; the rest, as
    (id, timestamp, temperature), to a separate side-output table."""
    base = _base(spark, "sensor_side_output", output)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        main, side = split_side_output(batch, threshold)
        write_batch(main, f"{base}/main", batch_id)
        write_batch(side, f"{base}/side", batch_id)
        batch.unpersist()

    drain(sensor_stream(spark, root), checkpoint or f"{base}/checkpoint", foreach_batch=split)
    return spark.read.parquet(f"{base}/main").select(*READING_COLUMNS)


# SQL form of the one-sensor filter over the stream view.
SENSOR_FILTER_SQL = "SELECT seq, sensor_id AS id, temperature FROM {view} WHERE sensor_id = '{sensor}'"


def sensor_filter_dsl(readings: DataFrame, sensor: str) -> DataFrame:
    """Method-call form of the one-sensor filter."""
    return readings.filter(F.col("sensor_id") == sensor).select("seq", F.col("sensor_id").alias("id"), "temperature")


def stream_sql_filter(spark: SparkSession, root: str, sensor: str = "sensor_1", view: str = "sensor_stream",
                      checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """One sensor's (seq, id, temperature) selected with SQL over a view of the stream, append output."""
    base = _base(spark, "stream_sql_filter", output)
    sensor_stream(spark, root).createOrReplaceTempView(view)
    selected = spark.sql(SENSOR_FILTER_SQL.format(view=view, sensor=sensor.replace("'", "''")))
    drain(selected, checkpoint or f"{base}/checkpoint", fmt="parquet", path=f"{base}/out")
    return spark.read.parquet(f"{base}/out")


def custom_source_readings(spark: SparkSession, root: str, checkpoint: str | None = None,
                           output: str | None = None) -> DataFrame:
    """Serve the readings through the registered offset-based source and read them as a stream."""
    from larkspur.sources.offset_source import register
    base = _base(spark, "custom_source_readings", output)
    fmt = register(spark)
    schema = "seq bigint, sensor_id string, ts bigint, temperature double"
    stream = (spark.readStream.format(fmt).option("path", table_path(root, "sensor_readings"))
              .option("schema", schema).option("offset_column", "seq").load())
    drain(stream, checkpoint or f"{base}/checkpoint", fmt="parquet", path=f"{base}/out")
    return spark.read.parquet(f"{base}/out").select(*READING_COLUMNS)


def _received(spark: SparkSession, root: str, base: str, checkpoint: str | None,
              max_files_per_trigger: int | None = None, processing_time: str | None = None) -> DataFrame:
    """All readings that the stream has received, each stored once by the sink's commit log.

    Files may arrive in any order. What follows a sensor's ``seq`` is computed
    over this table, so late files find their place, and one sensor's readings
    are spread over many tasks.
    """
    drain(sensor_stream(spark, root, max_files_per_trigger), checkpoint or f"{base}/checkpoint", fmt="parquet",
          path=f"{base}/readings", processing_time=processing_time)
    return spark.read.schema(STREAM_SCHEMAS["sensor_readings"]).parquet(f"{base}/readings")


def _needs_keyed_state(spark: SparkSession) -> None:
    """Keyed state of several kinds needs the RocksDB state store, set before the query starts."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def sensor_jump_alert_stream(spark: SparkSession, root: str, threshold: float = 10.0,
                             checkpoint: str | None = None, output: str | None = None,
                             processing_time: str = "1 second", max_files_per_trigger: int | None = None,
                             block_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Readings of the stream that differ from the sensor's previous one by more than ``threshold``.

    Each sensor's last temperature is kept as state. Micro-batches run every
    ``processing_time``, each with a checkpoint, and give their alerts at once. A late
    file corrects earlier alerts, and a restart neither loses nor repeats any.
    """
    _needs_keyed_state(spark)
    base = _base(spark, "sensor_jump_alert", output)
    alerts = MergeLog(spark, f"{base}/alerts", key="seq", order="seq", schema=JUMPS)
    drain(jump_alert_changes(sensor_stream(spark, root, max_files_per_trigger), threshold, block_width),
          checkpoint or f"{base}/checkpoint", foreach_batch=alerts.put, output_mode="update",
          processing_time=processing_time)
    return alerts.read().filter("holds").select("seq", "sensor_id", "prev_temperature", "temperature")


def sensor_rising_alert(spark: SparkSession, root: str, interval: int = 10, checkpoint: str | None = None,
                        output: str | None = None, max_files_per_trigger: int | None = None,
                        block_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Alerts when a sensor's temperature rises and does not fall for ``interval``
    seconds of event time: (sensor_id, armed_seq, armed_at, fired_at).

    A rise arms the sensor's timer, a fall deletes it. Timers are kept as state and
    survive a restart. Those that no later reading of their sensor has reached
    fire once another sensor's event time is past them.
    """
    _needs_keyed_state(spark)
    base = _base(spark, "sensor_rising_alert", output)
    alerts = MergeLog(spark, f"{base}/alerts", key="armed_seq", order="armed_seq", schema=TIMERS)
    timers = MergeLog(spark, f"{base}/timers", key="sensor_id", order="latest", schema=TIMERS)

    def put(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        alerts.put(batch.filter("holds is not null"), batch_id)
        timers.put(batch.filter("holds is null"), batch_id)
        batch.unpersist()

    drain(rising_alert_changes(sensor_stream(spark, root, max_files_per_trigger), interval, block_width),
          checkpoint or f"{base}/checkpoint", foreach_batch=put, output_mode="update")
    end = timers.read().agg(F.max("latest")).first()[0]
    due = timers.read().withColumn("fired_at", F.col("armed_at") + interval).filter(F.col("fired_at") <= F.lit(end))
    columns = "sensor_id", "armed_seq", "armed_at", "fired_at"
    return alerts.read().filter("holds").select(*columns).unionByName(due.select(*columns))


# --- text line streams --------------------------------------------------------------------

def text_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, root, "text_lines", max_files_per_trigger)


def word_counts_stream(lines: DataFrame) -> DataFrame:
    words = lines.select(F.explode(split_non_empty(F.col("line"), " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _run_word_count(spark: SparkSession, root: str, base: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    table = MergeLog(spark, f"{base}/counts", key="word", order="n", schema=WORD_COUNT_SCHEMA)

    def emit(batch: DataFrame, batch_id: int) -> None:
        table.put(batch, batch_id)

    drain(word_counts_stream(text_stream(spark, root, max_files_per_trigger)), checkpoint,
          foreach_batch=emit, output_mode="update")


def stream_word_count(spark: SparkSession, root: str, checkpoint: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Cumulative count per non-empty word over the text stream.

    Counts live in the stream's state; after every batch the updated words
    (absolute counts) are merged into a word table. A restart from the
    checkpoint continues the counts. Returns the table's final content.
    """
    base = _base(spark, "stream_word_count", output)
    _run_word_count(spark, root, base, checkpoint or f"{base}/checkpoint")
    return MergeLog(spark, f"{base}/counts", key="word", order="n", schema=WORD_COUNT_SCHEMA).read().select("word", "n")


def stream_resume_word_count(spark: SparkSession, root: str, checkpoint: str | None = None,
                             output: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """A stateful word count that can be stopped and restarted from its checkpoint.

    Each call drains the text-line files present under ``root`` (one file per
    batch) and stops once everything received is processed; calling it again
    with the same ``checkpoint`` and ``output`` after more files arrive resumes
    after the last committed batch, so every row is counted exactly once across
    restarts. Returns the word table as of the end of this run.
    """
    base = _base(spark, "stream_resume_word_count", output)
    _run_word_count(spark, root, base, checkpoint or f"{base}/checkpoint", max_files_per_trigger)
    return MergeLog(spark, f"{base}/counts", key="word", order="n", schema=WORD_COUNT_SCHEMA).read().select("word", "n")


def stream_line_counts(spark: SparkSession, root: str, checkpoint: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Lifetime count per whole line; the complete table is emitted after every batch.
    Returns the last emitted table."""
    base = _base(spark, "stream_line_counts", output)
    counts = text_stream(spark, root).groupBy("line").agg(F.count(F.lit(1)).alias("n"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{base}/snapshots", batch_id)

    drain(counts, checkpoint or f"{base}/checkpoint", foreach_batch=emit, output_mode="complete")
    snaps = spark.read.parquet(f"{base}/snapshots")
    last = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(F.broadcast(last), "batch_id").select("line", "n")


def _arrival_window_counts(spark: SparkSession, root: str, job: str, seconds: int, checkpoint: str | None,
                           output: str | None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts per (arrival window, line), kept in state and merged into a table after every batch."""
    base = _base(spark, job, output)
    # Without a watermark no line is too late, in whatever order files are read.
    lines = text_stream(spark, root, max_files_per_trigger)
    counts = (lines.groupBy(F.window("arrived_at", f"{seconds} seconds").alias("w"), "line")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), "line", "n")
              .withColumn("_key", F.concat_ws("\u0000", F.col("window_start").cast("string"), F.col("line"))))
    table = MergeLog(spark, f"{base}/counts", key="_key", order="n",
                     schema="_key string, window_start timestamp, line string, n bigint")

    def emit(batch: DataFrame, batch_id: int) -> None:
        table.put(batch, batch_id)

    drain(counts, checkpoint or f"{base}/checkpoint", foreach_batch=emit, output_mode="update")
    return table.read().drop("_key")


def line_batch_counts(spark: SparkSession, root: str, checkpoint: str | None = None, output: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Count per line within each 3-second arrival batch, nothing carried over."""
    out = _arrival_window_counts(spark, root, "line_batch_counts", 3, checkpoint, output, max_files_per_trigger)
    return out.select(F.col("window_start").alias("batch_start"), "line", "n")


def line_window_counts(spark: SparkSession, root: str, checkpoint: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Count per line in 6-second arrival windows sliding by 6 seconds."""
    out = _arrival_window_counts(spark, root, "line_window_counts", 6, checkpoint, output)
    return out.select("window_start", (F.col("window_start") + F.expr("INTERVAL 6 SECONDS")).alias("window_end"),
                      "line", "n")


def line_window_counts_keep_zero(spark: SparkSession, root: str, seconds: int = 6, checkpoint: str | None = None,
                                 output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line counts of the last arrival window of the stream; every line ever seen
    is kept, at 0 when absent from that window.

    Each batch adds its lines to the counts. When it opens a later window, what the
    departed one held is subtracted. So a batch reads itself and these two windows, not
    the lines before them; lines that come late for a departed window count 0.
    """
    base = _base(spark, "line_window_counts_keep_zero", output)
    counts = MergeLog(spark, f"{base}/counts", key="line", order="n", schema="line string, n bigint")
    schema = "window bigint, line string, n bigint, batch_id bigint"

    def add(batch: DataFrame, batch_id: int) -> None:
        window = F.floor(F.unix_seconds("arrived_at") / seconds).alias("window")
        added = batch.groupBy(window, "line").agg(F.count(F.lit(1)).alias("n")).persist()
        kept = read_written(spark, f"{base}/last-windows", schema)
        before = kept.filter(F.col("batch_id") < batch_id).agg(F.max("window")).first()[0] if kept else None
        now = max((w for w in (before, added.agg(F.max("window")).first()[0]) if w is not None), default=None)
        # Of each batch, only what lies in the last window is read again.
        write_batch(added.filter(F.col("window") == F.lit(now)), f"{base}/last-windows", batch_id)
        held = spark.read.schema(schema).parquet(f"{base}/last-windows").filter(
            (F.col("batch_id") <= batch_id) & F.col("window").isin([w for w in (before, now) if w is not None]))
        if now == before:
            held = held.join(added.select("line").distinct(), "line", "left_semi")
        # The departed window's lines come with 0, the present one's with their counts so far.
        changed = held.drop("batch_id").unionByName(added.filter(F.col("window") < F.lit(now)))
        in_window = F.when(F.col("window") == F.lit(now), F.col("n")).otherwise(0)
        counts.put(changed.groupBy("line").agg(F.sum(in_window).alias("n")), batch_id)
        added.unpersist()

    drain(text_stream(spark, root, max_files_per_trigger), checkpoint or f"{base}/checkpoint", foreach_batch=add)
    return counts.read()


def stream_file_lines(spark: SparkSession, folder: str, checkpoint: str | None = None,
                      output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of text files once as a stream of lines and stop when all are read.

    Files are laid out as ``<folder>/source_file=<name>/part-*.txt``, and each line keeps its
    1-based number in its file. Large files are read in blocks by many tasks: a
    line's number is its place in its block plus the lines of the blocks before it.
    """
    base = _base(spark, "stream_file_lines", output)
    reader = spark.readStream.format("text").schema("value string").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    blocks = (reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt").load(folder)
              .select("value", F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_block_start").alias("block")))
    block = ["batch_id", "path", "block"]

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("place", F.monotonically_increasing_id()), f"{base}/blocks", batch_id)

    drain(blocks, checkpoint or f"{base}/checkpoint", foreach_batch=store)
    lines = spark.read.schema("value string, path string, block bigint, place bigint, batch_id bigint").parquet(
        f"{base}/blocks")
    # The lines of a block have numbers in a row; one row is left of each block.
    sizes = lines.groupBy(*block).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    # Partition folder names are escaped once by the writer and once more in the file URI.
    name = F.url_decode(F.url_decode(F.regexp_extract("path", r"source_file=([^/]*)/", 1)))
    number = F.col("place") - F.col("first") + F.col("before") + 1
    return lines.join(sizes, block).select(name.alias("source_file"), number.cast("int").alias("line_no"),
                                           F.col("value").alias("line"))


def sensor_state_profile(spark: SparkSession, root: str, checkpoint: str | None = None,
                         output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The state kept per sensor over its stream: last value, list length, readings per
    degree, and running count, sum, maximum and minimum. Called again with the same
    ``output``, it goes on from the stored state."""
    from larkspur.streaming.profile import PROFILE, sensor_profiles_stream
    _needs_keyed_state(spark)
    base = _base(spark, "sensor_state_profile", output)
    table = MergeLog(spark, f"{base}/profiles", key="sensor_id", order="readings", schema=PROFILE)
    drain(sensor_profiles_stream(sensor_stream(spark, root, max_files_per_trigger)), checkpoint or f"{base}/checkpoint",
          foreach_batch=table.put, output_mode="update")
    return table.read()


def sensor_window_min(spark: SparkSession, root: str, size: int = 15, disorder: int = 3, lateness: int = 60,
                      checkpoint: str | None = None, output: str | None = None,
                      max_files_per_trigger: int | None = None, block_width: int | None = None) -> DataFrame:
    """The sensor window job over the readings stream: per sensor and window,
    the minimum temperature and last-arrived ts of accepted readings, with
    re-emitted updates and a late side output (see ``streaming.windows``)."""
    from larkspur.streaming.windows import BLOCK_WIDTH, windowed_min_stream
    base = _base(spark, "sensor_window_min", output)
    return windowed_min_stream(spark, sensor_stream(spark, root, max_files_per_trigger), base,
                               checkpoint or f"{base}/checkpoint", size, disorder, lateness,
                               block_width or BLOCK_WIDTH)


def sensor_running_min_latest(spark: SparkSession, root: str, checkpoint: str | None = None,
                              output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per sensor, for every reading of the stream: the minimum temperature so far
    beside the reading's own ts."""
    base = _base(spark, "sensor_running_min_latest", output)
    return running_min_latest(_received(spark, root, base, checkpoint, max_files_per_trigger))


def sensor_timer_fires_stream(spark: SparkSession, root: str, delay_seconds: int = 60,
                              checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Per-sensor event-time timers set ``delay_seconds`` after each reading, as a
    stream with registered timers; returns the timers that fired."""
    from larkspur.streaming.timers import timer_fires_stream
    _needs_keyed_state(spark)
    base = _base(spark, "sensor_timer_fires", output)
    fired = timer_fires_stream(sensor_stream(spark, root), delay_seconds)
    drain(fired, checkpoint or f"{base}/checkpoint", fmt="parquet", path=f"{base}/fired")
    return spark.read.parquet(f"{base}/fired")
