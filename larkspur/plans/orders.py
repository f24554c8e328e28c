"""Order change log jobs: parsing, routing, revenue metrics, exports and joins.

The feed is a topic of comma-separated lines. Parsing is one narrow stage of
built-in expressions (see ``functions.orders``); everything after it is a
grouped aggregate, a join or a file write. Amounts are exact decimals, so sums
do not depend on arrival or partition order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import with_column_once
from larkspur.functions.fingerprint import md5_text
from larkspur.functions.numbers import decimal_text
from larkspur.functions.orders import (MONEY, NON_REVENUE_STATUSES, STATUS_CANCELLED, STATUS_CREATED, STATUS_PAID,
                                       STATUS_REFUNDED, parse_order_lines, valid_order_lines)
from larkspur.functions.text import split_keep_inner
from larkspur.operators.ranking import with_position
from larkspur.operators.running import chunk_of, running
from larkspur.operators.udfs import map_with_setup
from larkspur.session import work_dir
from larkspur.sinks.keyvalue import TableStore
from larkspur.streaming.runner import drain, write_batch
from larkspur.tables import read_table, read_table_stream

TOTAL = "decimal(38,2)"
# Metric keys published by the order job.
REVENUE_KEY = "totalprice"
REFUND_KEY = "totalrefundordercount"
ROUTES = ("main", "cancelled", "refunded")


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_feed")


def valid_lines(spark: SparkSession, root: str) -> DataFrame:
    return valid_order_lines(feed(spark, root))


# --- per-line views ---------------------------------------------------------------

def event_time(parsed: DataFrame) -> DataFrame:
    """Event time: the later of create and operate time, or create time when operate is missing."""
    et = F.greatest(F.col("create_time"), F.col("operate_time"))
    return parsed.select("seq", "order_id", "status", "create_time", "operate_time",
                         et.alias("event_time"), F.unix_millis(et).alias("event_ms"))


def order_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each valid order line with its event time in timestamp and epoch milliseconds."""
    return event_time(valid_lines(spark, root))


def route(parsed: DataFrame) -> DataFrame:
    """Tag lines: 'cancelled' (1003), 'refunded' (1006), otherwise 'main'."""
    r = (F.when(F.col("status") == STATUS_CANCELLED, F.lit("cancelled"))
         .when(F.col("status") == STATUS_REFUNDED, F.lit("refunded"))
         .otherwise(F.lit("main")))
    return parsed.withColumn("route", r)


def side_outputs(routed: DataFrame) -> dict[str, DataFrame]:
    """The main output and the two side outputs of a routed feed."""
    return {name: routed.filter(F.col("route") == name) for name in ROUTES}


def _deliver(routed: DataFrame, base: str, batch_id: int) -> None:
    """Write one batch of each output to its own table, ``<base>/<route>``."""
    for name, rows in side_outputs(routed).items():
        write_batch(rows, f"{base}/{name}", batch_id)


def order_routing(spark: SparkSession, root: str, checkpoint: str | None = None,
                  output: str | None = None) -> DataFrame:
    """Route the order stream by status: cancelled and refunded lines go to tables of
    their own beside the main one. Returns all lines with their route."""
    base = output or work_dir(spark, "order_routing")
    stream = route(valid_order_lines(read_table_stream(spark, root, "order_feed"))).select(
        "seq", "order_id", "status", "amount", "route")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _deliver(batch, base, batch_id)
        batch.unpersist()

    drain(stream, checkpoint or f"{base}/checkpoint", foreach_batch=per_batch)
    tables = [spark.read.schema(stream.schema).parquet(f"{base}/{name}") for name in ROUTES]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def revenue_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("status").isin(*NON_REVENUE_STATUSES))


def revenue_total(parsed: DataFrame) -> DataFrame:
    return revenue_lines(parsed).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("total_amount"),
        F.count(F.lit(1)).alias("n_lines"))


def refund_total(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == STATUS_REFUNDED).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("refund_amount"),
        F.count(F.lit(1)).alias("refund_count"))


def _stream_totals(spark: SparkSession, root: str, job: str, totals, key: str, amount_col: str,
                   checkpoint: str | None, store_path: str | None) -> DataFrame:
    """Run a running-total stream over the feed; after each batch overwrite
    ``key`` in the metric store with the total as text; return the last totals.

    Totals and metrics lie beside the checkpoint, so a restart finds them."""
    checkpoint = (checkpoint or f"{work_dir(spark, job)}/checkpoint").rstrip("/")
    store = TableStore(spark, store_path or f"{checkpoint}-metrics")
    results = f"{checkpoint}-totals"
    parsed = valid_order_lines(read_table_stream(spark, root, "order_feed"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, results, batch_id)
        store.write(batch.select(F.lit(key).alias("field"), decimal_text(amount_col).alias("value")), batch_id)
        batch.unpersist()

    drain(totals(parsed), checkpoint, foreach_batch=publish, output_mode="complete")
    out = spark.read.parquet(results)
    last = out.agg(F.max("batch_id").alias("batch_id"))
    return out.join(last, "batch_id").drop("batch_id")


def order_revenue(spark: SparkSession, root: str, checkpoint: str | None = None,
                  store_path: str | None = None) -> DataFrame:
    """Running revenue over the order stream (statuses other than 1003, 1005, 1006);
    the metric ``totalprice`` is overwritten after each batch. Returns the final total."""
    out = _stream_totals(spark, root, "order_revenue", revenue_total, REVENUE_KEY, "total_amount",
                         checkpoint, store_path)
    return out.select("total_amount", "n_lines")


def order_refunds(spark: SparkSession, root: str, checkpoint: str | None = None,
                  store_path: str | None = None) -> DataFrame:
    """Running refund amount and count over the order stream; the metric
    ``totalrefundordercount`` (an amount) is overwritten after each batch."""
    out = _stream_totals(spark, root, "order_refunds", refund_total, REFUND_KEY, "refund_amount",
                         checkpoint, store_path)
    return out.select("refund_amount", "refund_count")


def cancel_export_rows(parsed: DataFrame) -> DataFrame:
    """Cancelled lines as the 20-column order_info row; fields 13 and 14 null."""
    return parsed.filter(F.col("status") == STATUS_CANCELLED).select(
        F.col("order_id").alias("id"), "consignee", "consignee_phone", "amount", "status", "user_id",
        "address", "comment", "trade_no", "description", "create_time", "operate_time", "expire_time",
        F.lit(None).cast("string").alias("unused_13"), F.lit(None).cast("string").alias("unused_14"),
        "image_url", "province_id", "discount", "original_amount", "freight")


def jdbc_batch_appender(url: str, table: str, properties: dict):
    """A foreachBatch writer appending each batch to a JDBC table at most once.

    Rows carry their batch id; a batch first deletes the rows of its own id
    (left by an earlier attempt), then appends, so replaying a batch leaves
    one copy of its rows.
    """
    from larkspur.sources.jdbc import append_table, execute

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        append_table(rows.limit(0), url, table, properties)
        execute(batch.sparkSession, url, properties, [f"DELETE FROM {table} WHERE \"batch_id\" = {int(batch_id)}"])
        append_table(rows, url, table, properties)

    return write


def order_cancel_export(spark: SparkSession, root: str, jdbc_url: str | None = None,
                        properties: dict | None = None, table: str = "order_info", checkpoint: str | None = None,
                        output: str | None = None) -> DataFrame:
    """Export every cancelled order line from the order stream to table ``order_info``
    as a 20-column typed row, appended over JDBC at most once per batch.

    Without ``jdbc_url`` an embedded Derby database in the job's folder is used
    (visible to this process only). Returns the table read back.
    """
    from larkspur.sources.jdbc import embedded_derby_url, read_whole_table
    base = output or work_dir(spark, "order_cancel_export")
    if jdbc_url is None:
        jdbc_url, properties = embedded_derby_url(base), {}
    props = dict(properties or {})
    rows = cancel_export_rows(valid_order_lines(read_table_stream(spark, root, "order_feed")))
    drain(rows, checkpoint or f"{base}/checkpoint", foreach_batch=jdbc_batch_appender(jdbc_url, table, props))
    return read_whole_table(spark, jdbc_url, table, props).drop("batch_id")


# --- the whole order job as one stream -------------------------------------------------

def order_stream_metrics(spark: SparkSession, root: str, checkpoint: str | None = None,
                         output: str | None = None, jdbc_url: str | None = None,
                         properties: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order job: parse the stream, set event time (5 s out-of-order bound),
    route by status, export cancellations, publish revenue and refund metrics and
    quarantine malformed lines; returns the final metric store (two keys).

    Cancelled lines are also appended to table ``order_info`` over JDBC (embedded
    Derby unless ``jdbc_url`` is given). The watermark only bounds state: no
    window follows it, so late lines are still counted. Each batch is parsed once
    and persisted while its outputs are written. Every output, the batch's totals
    included, is kept per batch id, so a replayed batch replaces its own part, and
    the metrics are the sums over all batches.
    """
    from larkspur.sources.jdbc import embedded_derby_url
    base = output or work_dir(spark, "order_stream_metrics")
    store = TableStore(spark, f"{base}/metrics")
    if jdbc_url is None:
        jdbc_url, properties = embedded_derby_url(base), {}
    export = jdbc_batch_appender(jdbc_url, "order_info", dict(properties or {}))
    stream = parse_order_lines(read_table_stream(spark, root, "order_feed", max_files_per_trigger))
    stream = stream.withColumn("event_time", F.greatest("create_time", "operate_time"))
    stream = stream.withWatermark("event_time", "5 seconds")

    def total(amount: Column, name: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL).alias(name)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rejects = batch.filter(F.col("reject_reason").isNotNull()).select("seq", "reject_reason", "line")
        write_batch(rejects, f"{base}/quarantine", batch_id)
        valid = route(batch.filter(F.col("reject_reason").isNull()))
        _deliver(valid, base, batch_id)
        export(cancel_export_rows(valid), batch_id)
        write_batch(valid.agg(
            total(F.when(~F.col("status").isin(*NON_REVENUE_STATUSES), F.col("amount")), REVENUE_KEY),
            total(F.when(F.col("status") == STATUS_REFUNDED, F.col("amount")), REFUND_KEY)), f"{base}/totals", batch_id)
        batch.unpersist()
        totals = spark.read.parquet(f"{base}/totals").agg(*(total(F.col(k), k) for k in (REVENUE_KEY, REFUND_KEY)))
        store.write(totals.select(F.explode(F.create_map(
            F.lit(REVENUE_KEY), decimal_text(REVENUE_KEY), F.lit(REFUND_KEY), decimal_text(REFUND_KEY)))
            .alias("field", "value")), batch_id)

    drain(stream, checkpoint or f"{base}/checkpoint", foreach_batch=per_batch)
    return store.read().select(F.col("field").alias("metric_key"), "value")


def order_feed_ingest(spark: SparkSession, root: str, checkpoint: str | None = None,
                      output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the order topic as a stream with its declared schema, write valid
    typed lines to an order lines table and rejects (seq, reason, raw line) to a
    quarantine table. Each batch's files are keyed by batch id, so resuming
    from the checkpoint neither loses nor repeats rows. Returns the order lines table."""
    base = output or work_dir(spark, "order_feed_ingest")
    checkpoint = checkpoint or f"{base}/checkpoint"
    stream = parse_order_lines(read_table_stream(spark, root, "order_feed", max_files_per_trigger))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter(F.col("reject_reason").isNotNull())
                    .select("seq", F.col("reject_reason").alias("reason"), "line"), f"{base}/quarantine", batch_id)
        write_batch(batch.filter(F.col("reject_reason").isNull()).drop("reject_reason", "line", "topic_partition"),
                    f"{base}/order_lines", batch_id)
        batch.unpersist()

    drain(stream, checkpoint, foreach_batch=per_batch)
    return spark.read.parquet(f"{base}/order_lines").select(
        "seq", "arrived_at", "order_id", "consignee", "consignee_phone", "amount", "status", "user_id",
        "address", "comment", "trade_no", "description", "create_time", "operate_time", "expire_time",
        "image_url", "province_id", "discount", "original_amount", "freight")


# --- keyed state of orders ----------------------------------------------------------------

def latest_state(parsed: DataFrame) -> DataFrame:
    """Per order id: fields of its latest valid line (greatest seq) and its number of lines."""
    last = F.max_by(F.struct("status", "amount", "user_id", "province_id", "create_time", "operate_time", "seq"),
                    "seq")
    return parsed.groupBy("order_id").agg(last.alias("_l"), F.count(F.lit(1)).alias("n_changes")).select(
        "order_id", "_l.status", "_l.amount", "_l.user_id", "_l.province_id", "_l.create_time",
        "_l.operate_time", F.col("_l.seq").alias("last_seq"), "n_changes")


def order_latest_state(spark: SparkSession, root: str, checkpoint: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Maintain a keyed orders table from the change stream.

    A streaming aggregate keeps, per order, its latest valid line (greatest
    seq) and its line count in the state store; after each batch the orders it
    changed are upserted into the table (matched ids updated, new ids
    inserted). The rows are absolute, and each batch replaces only its own
    folder, so replaying a batch leaves the table unchanged.
    """
    from larkspur.sinks.merge import MergeLog
    base = output or work_dir(spark, "order_latest_state")
    checkpoint = checkpoint or f"{base}/checkpoint"
    table = MergeLog(spark, f"{base}/orders", key="order_id", order="last_seq")
    stream = valid_order_lines(read_table_stream(spark, root, "order_feed"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.put(batch, batch_id)

    drain(latest_state(stream), checkpoint, foreach_batch=upsert, output_mode="update")
    return table.read()


def order_dedup_deliveries(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One row per distinct line text: the first arrival's seq and time, and the copy count."""
    first = F.min_by(F.struct("seq", "arrived_at"), "seq")
    dedup = feed(spark, root).groupBy("line").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies")).select(
        "_f.seq", "_f.arrived_at", "line", "copies")
    path = output or f"{work_dir(spark, 'order_dedup_deliveries')}/order_lines_dedup"
    dedup.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def daily_summary(parsed: DataFrame) -> DataFrame:
    # UTC day from epoch days, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("create_time") / 86400).cast("int"))
    return parsed.groupBy(day.alias("order_date"), "status").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("order_id").alias("n_orders"),
        F.sum("amount").cast(TOTAL).alias("amount"))


def daily_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per creation day (UTC) and status: lines, distinct orders and amount."""
    return daily_summary(valid_lines(spark, root))


def order_line_fingerprint(spark: SparkSession, root: str, charset: str = "UTF-8") -> DataFrame:
    """Every feed row with the MD5 of its raw line in ``charset``."""
    return feed(spark, root).select("seq", "line", md5_text("line", charset).alias("line_md5"))


def province_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue lines summed per province id (null province its own row)."""
    return revenue_lines(valid_lines(spark, root)).groupBy("province_id").agg(
        F.sum("amount").cast(TOTAL).alias("amount"), F.count(F.lit(1)).alias("n_lines"))


def status_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines per status value."""
    return valid_lines(spark, root).groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows, valid lines, rejects and the valid lines' summed amount, in one pass."""
    parsed = parse_order_lines(feed(spark, root))
    valid = F.col("reject_reason").isNull()
    return parsed.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_rejects"),
        F.coalesce(F.sum(F.when(valid, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("total_amount"))


def orders_sorted_by_amount(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines in a total order by amount descending, ties by seq, with gap-free positions."""
    rows = valid_lines(spark, root).select("seq", "order_id", "amount")
    return with_position(rows, [F.col("amount").desc(), F.col("seq")], "position")


def order_payment_pairs(orders: DataFrame, payments: DataFrame, batch_seconds: int = 3) -> DataFrame:
    """Pairs (paid order line, payment) with equal order id arriving in the same batch window.

    The batch is a tumbling event-time window of the arrival time, so in a
    stream-stream join Spark recognises it as event time and drops a window's
    join state once both sides' watermarks have passed it.
    """
    batch = lambda c: F.window(c, f"{batch_seconds} seconds")
    o = orders.filter(F.col("status") == STATUS_PAID).select(
        "seq", "order_id", F.col("amount").alias("order_amount"), batch("arrived_at").alias("batch"))
    p = payments.select("payment_id", "order_id", F.col("amount").cast(MONEY).alias("paid_amount"),
                        batch("arrived_at").alias("batch"))
    return o.join(p, ["order_id", "batch"]).select(
        "seq", "payment_id", "order_id", F.col("batch.start").alias("batch_start"), "order_amount", "paid_amount")


def order_payment_join(spark: SparkSession, root: str, batch_seconds: int = 3, watermark: str | None = None,
                       checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Join the paid-order stream with the payment stream: pairs of one order
    whose records arrive in the same ``batch_seconds`` arrival batch.

    The join keys are the order id and the arrival batch, so every pair is found
    in whatever order files are read. An endless stream can give a ``watermark``
    on arrival time: state older than that is dropped, and later rows of its
    batches with it. Pairs go to an append-only
    file sink, which is returned.
    """
    base = output or work_dir(spark, "order_payment_join")
    lines = valid_order_lines(read_table_stream(spark, root, "order_feed"))
    pays = read_table_stream(spark, root, "order_payments")
    if watermark:
        lines, pays = (side.withWatermark("arrived_at", watermark) for side in (lines, pays))
    pairs = order_payment_pairs(lines, pays, batch_seconds)
    drain(pairs, checkpoint or f"{base}/checkpoint", fmt="parquet", path=f"{base}/pairs")
    return spark.read.parquet(f"{base}/pairs")


def reconcile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order with a paid line or a payment: order amount, payments and a verdict."""
    paid = orders.filter(F.col("status") == STATUS_PAID).select("order_id").distinct()
    amount = orders.groupBy("order_id").agg(F.max_by("amount", "seq").alias("order_amount"))
    pays = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_payments"),
                                            F.sum("amount").cast(TOTAL).alias("paid_total"))
    ids = paid.unionByName(pays.select("order_id")).distinct()
    joined = ids.join(amount, "order_id", "left").join(pays, "order_id", "left")
    n = F.coalesce(F.col("n_payments"), F.lit(0))
    verdict = (F.when(F.col("order_amount").isNull(), F.lit("orphan"))
               .when(n == 0, F.lit("unpaid"))
               .when(n > 1, F.lit("duplicate"))
               .when(F.col("paid_total") != F.col("order_amount"), F.lit("mismatch"))
               .otherwise(F.lit("ok")))
    return joined.select("order_id", "order_amount", n.alias("n_payments"), "paid_total", verdict.alias("verdict"))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile paid orders with payment notices: orphan, unpaid, duplicate, mismatch or ok."""
    return reconcile(valid_lines(spark, root), read_table(spark, root, "order_payments"))


def ingest_fanout(spark: SparkSession, root: str, checkpoint: str | None = None, output: str | None = None,
                  kafka_servers: str | None = None, topic: str = "order") -> DataFrame:
    """Copy the raw line stream to an archive folder and to the order topic.

    Each batch is read once, persisted, and written to both sinks; both writes
    are keyed by batch id (the archive folder per batch, the topic through a
    per-batch folder when no Kafka servers are given), so a replayed batch adds
    no second copy. Returns the archive's content.
    """
    base = output or work_dir(spark, "ingest_fanout")
    checkpoint = checkpoint or f"{base}/checkpoint"
    stream = read_table_stream(spark, root, "order_feed").select("seq", "line")

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, f"{base}/archive", batch_id)
        message = batch.select(F.col("line").alias("value"))
        if kafka_servers:
            (message.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
             .option("topic", topic).save())
        else:
            write_batch(batch.select("seq", F.col("line").alias("value")), f"{base}/topic_{topic}", batch_id)
        batch.unpersist()

    drain(stream, checkpoint, foreach_batch=fan_out)
    return spark.read.parquet(f"{base}/archive").select("seq", "line")


def observed_ingest_metrics(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the valid order lines and gather side totals in the same pass.

    The totals are an ``observe`` on the written DataFrame: Spark computes them
    while the write job runs, with no second scan of the feed.
    """
    from pyspark.sql import Observation
    parsed = parse_order_lines(feed(spark, root))
    valid = F.col("reject_reason").isNull()
    obs = Observation("ingest")
    observed = parsed.observe(
        obs,
        F.count(F.lit(1)).alias("lines_read"), F.count_if(valid).alias("lines_valid"),
        F.count_if(~valid).alias("lines_rejected"),
        F.coalesce(F.sum(F.when(valid, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("amount_valid"),
        F.count_if(F.col("line") == "").alias("empty_lines"))
    path = output or f"{work_dir(spark, 'observed_ingest_metrics')}/order_lines"
    observed.filter(valid).drop("reject_reason").write.mode("overwrite").parquet(path)
    m = obs.get
    schema = "lines_read bigint, lines_valid bigint, lines_rejected bigint, amount_valid decimal(38,2), empty_lines bigint"
    return spark.createDataFrame([(m["lines_read"], m["lines_valid"], m["lines_rejected"], m["amount_valid"],
                                   m["empty_lines"])], schema)


# The statuses of an order that goes well: created, paid, shipped, completed.
ORDER_PATH = [1001, 1002, 1004, 1005]


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per order, its status changes in order of arrival and whether they follow the
    usual path so far. A repeated delivery of a line counts once, when it first came."""
    first = feed(spark, root).groupBy("line").agg(F.min("seq").alias("seq"))
    changes = valid_order_lines(first).groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", F.col("status").cast("string").alias("s")))).alias("_c"))
    all_ = F.transform("_c", lambda c: c["s"])
    changed = F.filter(all_, lambda s, i: (i == 0) | (s != F.get(all_, i - 1)))
    path = F.array(*(F.lit(str(s)) for s in ORDER_PATH))
    return changes.select("order_id", changed.alias("statuses")).withColumn(
        "follows_path", F.col("statuses") == F.slice(path, F.lit(1), F.size("statuses")))


def customer_running_spend(spark: SparkSession, root: str, chunk_width: int = 1 << 20) -> DataFrame:
    """For every paid order, what its customer has spent up to then and on how many orders.

    An order is paid by its first line with that status; arrival order decides.
    """
    paid = (valid_lines(spark, root).filter(F.col("status") == STATUS_PAID).groupBy("order_id")
            .agg(F.min(F.struct("seq", "user_id", "amount")).alias("p")).select("p.*", "order_id"))
    chunk = chunk_of("seq", chunk_width)
    spent = running(paid, ["user_id"], ["seq"], chunk, F.col("amount").cast(TOTAL), "sum", "spent_so_far")
    counted = running(spent, ["user_id"], ["seq"], chunk, F.lit(1).cast("bigint"), "sum", "orders_so_far")
    return counted.select("seq", "user_id", "order_id", "amount", F.col("spent_so_far").cast(TOTAL).alias("spent_so_far"),
                          "orders_so_far")


class PseudonymKey:
    """A secret that a task loads once and wipes when it ends."""

    def __init__(self, load: Callable[[], str]):
        self.secret = bytearray(load().encode())

    def fingerprints(self, texts: pd.Series) -> pd.Series:
        """MD5 of the secret followed by each text, in hex; none for a null."""
        keyed = hashlib.md5(self.secret)

        def one(text: str) -> str:
            digest = keyed.copy()
            digest.update(text.encode())
            return digest.hexdigest()

        return texts.map(one, na_action="ignore")

    def release(self) -> None:
        self.secret[:] = bytes(len(self.secret))


def pseudonymised_orders(spark: SparkSession, root: str, secret: str = "secret",
                         load_secret: Callable[[], str] | None = None) -> DataFrame:
    """Valid order lines for analysts: customer and phone replaced by keyed fingerprints,
    all other personal data left out.

    Each task loads the secret once, through ``load_secret`` where it lies in a vault,
    and wipes it at its end, also after an error. Equal texts have equal keys under one secret.
    """
    fields = with_column_once(read_table(spark, root, "order_feed").select("seq", "line"),
                              split_keep_inner(F.col("line"), ","), "fields")
    kept = ["seq", "order_id", "amount", "status", "create_time", "province_id"]
    # The customer's field as it is written, so that +7 and 7 stay apart.
    rows = valid_order_lines(fields).select(
        *kept, F.get("fields", F.lit(5)).alias("customer_key"), F.nullif("consignee_phone", F.lit("")).alias("phone_key"))
    # Other columns pass Python as they are; money and times as text and numbers keep their exact values.
    plain = rows.withColumns({"amount": F.col("amount").cast("string"), "create_time": F.unix_seconds("create_time")})

    def hide(key: PseudonymKey, batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(**{c: key.fingerprints(batch[c]) for c in ("customer_key", "phone_key")}).astype(
            {"province_id": "Int64"})

    hidden = map_with_setup(plain, hide, plain.schema.simpleString()[7:-1],
                            setup=lambda: PseudonymKey(load_secret or (lambda: secret)), teardown=PseudonymKey.release)
    return hidden.withColumns({"amount": F.col("amount").cast(MONEY), "create_time": F.timestamp_seconds("create_time")})


def expired_unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that have only ever been created and whose time to pay is over, so that their
    stock can be released. ``now`` is the latest event time of the feed."""
    lines = valid_lines(spark, root).select(
        "seq", "order_id", "status", "user_id", "amount", "create_time", "expire_time",
        F.greatest("create_time", "operate_time").alias("event_time"))
    now = lines.agg(F.max("event_time")).first()[0]
    newest = F.max_by(F.struct("user_id", "amount", "create_time", "expire_time"), "seq").alias("last")
    return (lines.groupBy("order_id").agg(newest, F.bool_and(F.col("status") == STATUS_CREATED).alias("unpaid"))
            .filter("unpaid").select("order_id", "last.*").filter(F.col("expire_time") <= F.lit(now)))


def daily_channel_settlement(spark: SparkSession, root: str) -> DataFrame:
    """What each payment channel took per UTC day: gross, refunded, net, and what belongs to no known order.

    Retried notices of an order count once, as the first to arrive.
    """
    fields = ["channel", "amount", "paid_at"]
    first = F.min_by(F.struct(*fields), F.struct("arrived_at", "payment_id")).alias("p")
    payments = read_table(spark, root, "order_payments").groupBy("order_id").agg(first).select("order_id", "p.*")
    orders = valid_lines(spark, root).groupBy("order_id").agg(
        F.bool_or(F.col("status") == STATUS_REFUNDED).alias("refunded"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("paid_at") / 86400).cast("int"))
    total = lambda what: F.coalesce(F.sum(what), F.lit(0)).cast(TOTAL)
    known = payments.join(orders, "order_id", "left").withColumn("pay_date", day)
    return known.groupBy("pay_date", "channel").agg(
        F.count(F.lit(1)).alias("payments"), total("amount").alias("gross"),
        total(F.when(F.col("refunded"), F.col("amount"))).alias("refunded"),
        total(F.when(F.col("refunded").isNull(), F.col("amount"))).alias("unmatched"),
    ).withColumn("net", (F.col("gross") - F.col("refunded")).cast(TOTAL))
