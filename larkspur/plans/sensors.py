"""Sensor reading jobs: running values, buckets, windows, alerts and routing.

Readings arrive in ``seq`` order with event time ``ts`` in epoch seconds.
One sensor holds about a tenth of all rows, so per-sensor sequences are
processed in chunks of ``seq`` (or ``ts``) rather than one task per sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.numbers import double_text
from larkspur.operators import aggregates as agg
from larkspur.operators.layout import bucket_arrays_max_sum, bucket_of, bucket_select, gather, resize
from larkspur.operators.lateness import label_lateness
from larkspur.operators.ranking import top_n, with_position
from larkspur.operators.running import DEFAULT_CHUNK_WIDTH, chunk_of, previous_value, running
from larkspur.operators.windows import sliding_starts, tumbling_start, window_bounds
from larkspur.tables import read_table

READING_COLUMNS = ["seq", "sensor_id", "ts", "temperature"]
# Readings above this temperature are "high".
HIGH_TEMPERATURE = 30.0


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_readings").select(*READING_COLUMNS)


def with_temperature(df: DataFrame) -> DataFrame:
    return df.filter(F.col("temperature").isNotNull())


# --- running values per sensor -------------------------------------------------

def running_min_latest(df: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Per reading: the sensor's minimum temperature so far beside the row's own ts."""
    r = running(with_temperature(df), ["sensor_id"], ["seq"], chunk_of("seq", chunk_width),
                F.col("temperature"), "min", "min_temperature")
    return r.select("seq", "sensor_id", "ts", "min_temperature")


def sensor_running_min_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, for every reading: minimum temperature so far and the reading's own ts."""
    return running_min_latest(readings(spark, root))


def running_min_first_fields(df: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Per reading: minimum so far; ts taken from the sensor's first reading."""
    valid = with_temperature(df)
    first_ts = valid.groupBy("sensor_id").agg(F.min_by("ts", "seq").alias("first_ts"))
    r = running(valid, ["sensor_id"], ["seq"], chunk_of("seq", chunk_width), F.col("temperature"),
                "min", "min_temperature")
    return r.join(first_ts, "sensor_id").select("seq", "sensor_id", F.col("first_ts").alias("ts"), "min_temperature")


def sensor_running_min(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, for every reading: minimum so far, ts from the sensor's first reading."""
    return running_min_first_fields(readings(spark, root))


def running_min_by(df: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Per reading: the whole record holding the minimum so far; the earliest wins ties."""
    rec = F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"), F.col("ts").alias("ts"))
    r = running(with_temperature(df), ["sensor_id"], ["seq"], chunk_of("seq", chunk_width), rec, "min", "_m")
    return r.select("seq", "sensor_id", F.col("_m.s").alias("min_seq"), F.col("_m.ts").alias("min_ts"),
                    F.col("_m.t").alias("min_temperature"))


def sensor_running_min_by(spark: SparkSession, root: str) -> DataFrame:
    return running_min_by(readings(spark, root))


# --- lists, buckets and folds ---------------------------------------------------

def sensor_readings_lists(df: DataFrame) -> DataFrame:
    return agg.sorted_values_per_key(df, "sensor_id", "temperature", "temperatures")


def readings_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Every temperature per sensor, sorted ascending with nulls last, and the row count."""
    return sensor_readings_lists(readings(spark, root))


def sensor_bucket_max_sum(spark: SparkSession, root: str, n_buckets: int = 2, seed: float = 0.0) -> DataFrame:
    """Per sensor: sum over its buckets (seq mod n) of max(seed, the bucket's maximum)."""
    df = with_temperature(readings(spark, root))
    return agg.max_per_bucket_sum(df, "sensor_id", bucket_of("seq", n_buckets), "temperature", seed)


def sensor_seeded_sum(spark: SparkSession, root: str, n_buckets: int = 2, seed: float = 0.0) -> DataFrame:
    """Per sensor: sum of temperatures plus seed once per bucket holding the sensor."""
    df = with_temperature(readings(spark, root))
    return agg.seeded_sum_per_key(df, "sensor_id", bucket_of("seq", n_buckets), "temperature", seed)


def seeded_fold_total(spark: SparkSession, root: str, n_buckets: int = 2, seed: float = 10.0) -> DataFrame:
    """Sum of all temperatures plus seed x (n_buckets + 1)."""
    return agg.seeded_fold(with_temperature(readings(spark, root)), "temperature", n_buckets, seed)


def bucket_max(spark: SparkSession, root: str, n_buckets: int = 2) -> DataFrame:
    """Per bucket (seq mod n): greatest temperature and row count."""
    df = readings(spark, root)
    return df.groupBy(bucket_of("seq", n_buckets).cast("bigint").alias("bucket")).agg(
        F.max("temperature").alias("max_temperature"), F.count(F.lit(1)).alias("n"))


def bucket_select_readings(spark: SparkSession, root: str, n_buckets: int = 2, index: int = 1,
                           step: int = 100) -> DataFrame:
    """The readings of bucket ``index``. Arrival numbers go up in steps of ``step``, so
    a reading's bucket is the number of its step mod ``n_buckets``."""
    df = readings(spark, root)
    return bucket_select(df, bucket_of(F.floor(F.col("seq") / step), n_buckets), index)


def bucket_arrays_max_sum_readings(spark: SparkSession, root: str, n_buckets: int = 2) -> DataFrame:
    """Sum over buckets of each bucket's greatest temperature."""
    return bucket_arrays_max_sum(readings(spark, root), bucket_of("seq", n_buckets), "temperature")


# --- dedup, order, sample -----------------------------------------------------

def distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct (sensor_id, ts, temperature), null equal to null."""
    df, reading = readings(spark, root), ("sensor_id", "ts", "temperature")
    return (gather(df, df.count(), *reading).groupBy(*reading)
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
            .select("first_seq", "sensor_id", "ts", "temperature", "copies"))


def first_arrivals(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first n readings by seq."""
    return top_n(readings(spark, root), ["seq"], n)


def coldest_readings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n readings with the smallest temperatures, ties by seq."""
    return top_n(with_temperature(readings(spark, root)), ["temperature", "seq"], n)


def sample_by_hash(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a
    seeded hash of its key: the same seed keeps the same rows however the
    table is partitioned."""
    u = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63))
    return df.filter(u < F.lit(fraction))


def sampled_readings(spark: SparkSession, root: str, fraction: float = 0.4, seed: int = 1) -> DataFrame:
    """A seeded sample without replacement, each reading kept with probability ``fraction``."""
    return sample_by_hash(readings(spark, root), "seq", fraction, seed)


def readings_zip_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Pair the i-th reading by arrival with the i-th by event time, with each
    arrival's displacement between the two orders."""
    df = readings(spark, root).filter(F.col("ts").isNotNull()).select("seq", "ts")
    # Each reading takes its place by arrival along into the order of event time. A repeated
    # seq stands at several places by arrival, and is paired with each of them.
    n = df.count()
    arrived = with_position(df, ["seq"], "first", copies="copies", n_rows=n)
    both = with_position(arrived, ["ts", "seq"], "pos_b", n_rows=n).filter(F.col("seq").isNotNull()).select(
        "seq", "pos_b", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("copies") - 1)).alias("pos_a"))
    by_a = both.select(F.col("pos_a").alias("position"), F.col("seq").alias("arrival_seq"),
                       (F.col("pos_b") - F.col("pos_a")).alias("displacement"))
    by_b = both.select(F.col("pos_b").alias("position"), F.col("seq").alias("event_seq"))
    return by_a.join(by_b, "position").select("position", "arrival_seq", "event_seq", "displacement")


# --- event-time windows -----------------------------------------------------------

def hourly_stats(df: DataFrame) -> DataFrame:
    hour = F.timestamp_seconds(tumbling_start(F.col("ts"), 3600))
    return (df.filter(F.col("ts").isNotNull())
            .groupBy("sensor_id", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("temperature").isNull()).alias("n_null"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.avg("temperature").alias("mean_temperature")))


def sensor_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and UTC hour: count, null count, min, max and mean temperature."""
    return hourly_stats(readings(spark, root))


# Sensor window job settings: 15 s windows, 3 s disorder, 60 s allowed lateness.
WINDOW_SECONDS, DISORDER_SECONDS, LATENESS_SECONDS = 15, 3, 60


def window_min_accepted(df: DataFrame, size: int = WINDOW_SECONDS, disorder: int = DISORDER_SECONDS,
                        lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Per sensor and window: minimum temperature, last-arrived ts and count of accepted rows."""
    labelled = label_lateness(df.filter(F.col("ts").isNotNull()), "seq", "ts", size, disorder, lateness)
    accepted = labelled.filter(~F.col("too_late"))
    return (accepted.groupBy("sensor_id", "window_start")
            .agg(F.min("temperature").alias("min_temperature"),
                 F.max_by("ts", "seq").alias("last_ts"),
                 F.count(F.lit(1)).alias("n"))
            .select("sensor_id", *window_bounds(F.col("window_start"), size),
                    "min_temperature", "last_ts", "n"))


def sensor_window_min(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 15 s window: minimum temperature and last-arrived ts of the
    rows accepted under 3 s disorder and 60 s allowed lateness."""
    return window_min_accepted(readings(spark, root))


def late_readings(df: DataFrame, size: int = WINDOW_SECONDS, disorder: int = DISORDER_SECONDS,
                  lateness: int = LATENESS_SECONDS) -> DataFrame:
    labelled = label_lateness(df.filter(F.col("ts").isNotNull()), "seq", "ts", size, disorder, lateness)
    return labelled.filter(F.col("too_late")).select(
        "seq", "sensor_id", "ts", "temperature", F.col("window_end").cast("bigint"), F.col("wm").cast("bigint"))


def sensor_late_readings(spark: SparkSession, root: str) -> DataFrame:
    """The side output of readings that arrive after their window expired."""
    return late_readings(readings(spark, root))


def daily_min_utc8(df: DataFrame) -> DataFrame:
    day = 86400
    start = tumbling_start(F.col("ts"), day, offset=-8 * 3600)
    return (df.filter(F.col("ts").isNotNull()).groupBy("sensor_id", start.alias("_s"))
            .agg(F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
                 F.count(F.lit(1)).alias("n"))
            .select("sensor_id", *window_bounds(F.col("_s"), day), "min_temperature", "max_temperature", "n"))


def sensor_daily_min_utc8(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and day starting at midnight UTC+8: min, max and count."""
    return daily_min_utc8(readings(spark, root))


def sliding_window_min(df: DataFrame, size: int = 15, slide: int = 10) -> DataFrame:
    rows = df.filter(F.col("ts").isNotNull()).select(
        "sensor_id", "temperature", F.explode(sliding_starts(F.col("ts"), size, slide)).alias("_s"))
    return (rows.groupBy("sensor_id", "_s")
            .agg(F.min("temperature").alias("min_temperature"), F.count(F.lit(1)).alias("n"))
            .select("sensor_id", *window_bounds(F.col("_s"), size), "min_temperature", "n"))


def sensor_sliding_window(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, 15 s windows sliding every 10 s: minimum temperature and count."""
    return sliding_window_min(readings(spark, root))


def sessions(df: DataFrame, gap: int = 10, chunk_width: int = 3600) -> DataFrame:
    """Per sensor, sessions of readings whose consecutive event times are at most ``gap`` apart.

    A reading starts a session when the previous reading (by ts, then seq) is
    more than ``gap`` earlier; its session start is the latest start so far.
    Both steps run chunk by chunk of ts, so a busy sensor is split over tasks.
    """
    rows = df.filter(F.col("ts").isNotNull())
    chunk = chunk_of("ts", chunk_width)
    prev = previous_value(rows, ["sensor_id"], ["ts", "seq"], chunk, F.col("ts"), "_prev_ts")
    starts = prev.withColumn("_start", F.when(
        F.col("_prev_ts").isNull() | (F.col("ts") - F.col("_prev_ts") > gap), F.col("ts")))
    tagged = running(starts, ["sensor_id"], ["ts", "seq"], chunk, F.col("_start"), "max", "_session")
    return (tagged.groupBy("sensor_id", "_session")
            .agg(F.max("ts").alias("_last"), F.count(F.lit(1)).alias("n"),
                 F.min("temperature").alias("min_temperature"))
            .select("sensor_id", F.timestamp_seconds(F.col("_session")).alias("session_start"),
                    F.timestamp_seconds(F.col("_last") + F.lit(gap)).alias("session_end"),
                    "n", "min_temperature"))


def sensor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, sessions separated by gaps of more than 10 s."""
    return sessions(readings(spark, root))


def timer_fires(df: DataFrame, delay: int = 60) -> DataFrame:
    """Timers at ts + delay per sensor (equal ones merged) that the final watermark,
    the greatest ts, has reached."""
    rows = df.filter(F.col("ts").isNotNull())
    # The final watermark is one scalar, read once and applied as a literal filter.
    wm, n = rows.agg(F.max("ts"), F.count(F.lit(1))).first()
    timers = rows.select("sensor_id", (F.col("ts") + F.lit(delay)).alias("fire_at"))
    timers = timers.filter(F.col("fire_at") <= F.lit(wm).cast("long"))
    return gather(timers, n, "sensor_id", "fire_at").groupBy("sensor_id", "fire_at").agg(
        F.count(F.lit(1)).alias("n_registrations"))


def sensor_timer_fires(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor timers set 60 s after each reading that fire by the end of input."""
    return timer_fires(readings(spark, root))


# --- alerts ---------------------------------------------------------------------------

def jump_alerts(df: DataFrame, threshold: float = 10.0, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Readings that differ from the sensor's previous reading by more than ``threshold``."""
    valid = with_temperature(df)
    prev = previous_value(valid, ["sensor_id"], ["seq"], chunk_of("seq", chunk_width), F.col("temperature"),
                          "prev_temperature")
    return prev.filter(F.abs(F.col("temperature") - F.col("prev_temperature")) > threshold).select(
        "seq", "sensor_id", "prev_temperature", "temperature")


def sensor_jump_alert(spark: SparkSession, root: str) -> DataFrame:
    """Alerts when consecutive readings of a sensor differ by more than 10 degrees."""
    return jump_alerts(readings(spark, root))


# --- routing and filters -----------------------------------------------------------

def high_low(df: DataFrame, threshold: float = HIGH_TEMPERATURE, routes: tuple[str, ...] = ("high", "low")) -> DataFrame:
    tagged = with_temperature(df).withColumn(
        "route", F.when(F.col("temperature") > threshold, F.lit("high")).otherwise(F.lit("low")))
    return tagged.filter(F.col("route").isin(*routes))


def sensor_high_low_split(spark: SparkSession, root: str, routes: tuple[str, ...] = ("high", "low")) -> DataFrame:
    """Readings tagged high (above 30) or low; ``routes`` selects which to keep."""
    return high_low(readings(spark, root), routes=routes)


def split_side_output(df: DataFrame, threshold: float = HIGH_TEMPERATURE) -> tuple[DataFrame, DataFrame]:
    """(main, side): readings above ``threshold``, and the rest as (id, timestamp, temperature)."""
    main = df.filter(F.col("temperature") > threshold)
    side = df.filter(F.col("temperature") <= threshold).select(
        F.col("sensor_id").alias("id"), F.col("ts").alias("timestamp"), "temperature")
    return main, side


def prefix_filter(df: DataFrame, prefix: str = "sensor_1") -> DataFrame:
    return df.filter(F.col("sensor_id").startswith(prefix))


def sensor_prefix_filter(spark: SparkSession, root: str, prefix: str = "sensor_1") -> DataFrame:
    """Readings whose sensor id starts with ``prefix`` (exact, case-sensitive)."""
    return prefix_filter(readings(spark, root), prefix)


def warning_health(df: DataFrame, threshold: float = HIGH_TEMPERATURE) -> DataFrame:
    """High readings as (id, temperature, 'warning'); the rest as (id, 'healthy')."""
    valid = with_temperature(df)
    high = valid.filter(F.col("temperature") > threshold).select(
        "seq", F.col("sensor_id").alias("id"), "temperature", F.lit("warning").alias("status"))
    low = valid.filter(F.col("temperature") <= threshold).select(
        "seq", F.col("sensor_id").alias("id"), F.lit("healthy").alias("status"))
    return high.unionByName(low, allowMissingColumns=True).select("seq", "id", "temperature", "status")


def sensor_warning_health(spark: SparkSession, root: str) -> DataFrame:
    """Warnings for readings above 30 and healthy notices for the rest, as one stream."""
    return warning_health(readings(spark, root))


def temperature_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 per sensor; each is one of the sensor's values,
    within 1/accuracy of the true rank."""
    valid = with_temperature(df)
    q = F.percentile_approx("temperature", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "sensor_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def sensor_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return temperature_quantiles(readings(spark, root))


def latest_per_sensor(df: DataFrame) -> DataFrame:
    """Each sensor's temperature from its greatest seq (null temperatures skipped)."""
    return with_temperature(df).groupBy("sensor_id").agg(F.max_by("temperature", "seq").alias("temp"))


def reading_text(df: DataFrame) -> DataFrame:
    """'SensorReading(id,ts,temperature)' for readings with ts and temperature."""
    rows = df.filter(F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    return rows.select("seq", F.concat(F.lit("SensorReading("), F.col("sensor_id"), F.lit(","),
                                       F.col("ts").cast("string"), F.lit(","), double_text("temperature"),
                                       F.lit(")")).alias("value"))


# --- layout and round trips -------------------------------------------------------------

def compact_readings(spark: SparkSession, root: str, n_files: int = 8, redistribute: bool = True,
                     output: str | None = None) -> DataFrame:
    """Rewrite the readings into at most ``n_files`` files and read them back.

    ``redistribute`` shuffles rows evenly into exactly ``n_files`` partitions;
    otherwise existing partitions are merged without a shuffle (coalesce),
    which can only reduce the file count.
    """
    from larkspur.session import work_dir
    path = output or f"{work_dir(spark, 'compact_readings')}/readings"
    resize(readings(spark, root), n_files, redistribute).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*READING_COLUMNS)


def hash_partitioned_readings(spark: SparkSession, root: str, n_partitions: int = 16,
                              output: str | None = None) -> DataFrame:
    """Write readings with all rows of a sensor in the same output partition ``p``."""
    from larkspur.operators.layout import hash_partition, write_partitioned_by
    from larkspur.session import work_dir
    path = output or f"{work_dir(spark, 'hash_partitioned_readings')}/readings"
    write_partitioned_by(hash_partition(readings(spark, root), n_partitions, "sensor_id"), path, "p")
    return spark.read.parquet(path).select(*READING_COLUMNS, F.col("p").cast("int"))


def typed_records_reload(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Save the readings in a typed columnar form and reload them with names and types intact."""
    from larkspur.session import work_dir
    from larkspur.sinks.files import write_typed
    path = output or f"{work_dir(spark, 'typed_records_reload')}/readings"
    write_typed(readings(spark, root), path)
    return spark.read.parquet(path)
