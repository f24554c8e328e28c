"""Streams equal their batch form, whatever the batch boundaries; restarts and
replayed batches neither lose nor repeat rows."""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

import brute
from helpers import data_sets, assert_same_rows
from larkspur.plans import orders, sensors, streams
from larkspur.streaming import ordered, packed


def spool(table: pa.Table, name: str, order: str, n_files: int, root: str | None = None,
          start: int = 0, stop: int | None = None, mixed: bool = False) -> str:
    """Write ``table`` as part files of ``<root>/<name>.parquet`` in ``order``,
    with increasing modification times, as a stream source receives them;
    ``mixed`` files arrive in another order."""
    root = root or tempfile.mkdtemp(prefix="spool-")
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    table = table.sort_by(order)
    bounds = [table.num_rows * i // n_files for i in range(n_files + 1)]
    for i in range(start, stop if stop is not None else n_files):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        time = 1_000_000 + (i * 7 % n_files if mixed else i)
        os.utime(path, (time, time))
    return root


def arrow_table(data_root, name):
    return pq.read_table(os.path.join(data_sets(data_root)[0], f"{name}.parquet"))


def small_readings(data_root):
    return arrow_table(data_root, "sensor_readings")


def test_sensor_streams_do_not_depend_on_file_order(spark, data_root):
    df = small_readings(data_root)
    source = data_sets(data_root)[0]
    root = spool(df, "sensor_readings", "seq", 12, mixed=True)
    assert_same_rows(streams.sensor_rising_alert(spark, root, max_files_per_trigger=5), brute.rising_alerts(df.to_pandas()))
    assert_same_rows(streams.sensor_jump_alert_stream(spark, root, max_files_per_trigger=5),
                     brute.sensor_jump_alert(source))
    running = df.to_pandas().dropna(subset="temperature").sort_values("seq")
    running["min_temperature"] = running.groupby("sensor_id").temperature.cummin()
    assert_same_rows(streams.sensor_running_min_latest(spark, root, max_files_per_trigger=5),
                     running[["seq", "sensor_id", "ts", "min_temperature"]])


def test_jump_alerts_after_a_restart_are_complete(spark, data_root):
    df, out = small_readings(data_root), tempfile.mkdtemp(prefix="jumps-")
    root = spool(df, "sensor_readings", "seq", 4, stop=2)
    streams.sensor_jump_alert_stream(spark, root, output=out)
    spool(df, "sensor_readings", "seq", 4, root=root, start=2)
    assert_same_rows(streams.sensor_jump_alert_stream(spark, root, output=out),
                     brute.sensor_jump_alert(data_sets(data_root)[0]))


def test_orders_are_delivered_by_route(spark, data_root):
    source, out = data_sets(data_root)[0], tempfile.mkdtemp(prefix="routes-")
    orders.order_routing(spark, source, output=out)
    expected = brute.order_routing(source)
    for name, rows in expected.groupby("route"):
        assert_same_rows(spark.read.parquet(f"{out}/{name}").drop("batch_id"), rows)


def test_order_metrics_add_up_over_batches(spark, data_root):
    source, out = data_sets(data_root)[0], tempfile.mkdtemp(prefix="metrics-")
    root = spool(arrow_table(data_root, "order_feed"), "order_feed", "seq", 4, mixed=True)
    assert_same_rows(orders.order_stream_metrics(spark, root, output=out, max_files_per_trigger=2),
                     brute.order_stream_metrics(source))
    routes = brute.order_routing(source).route.value_counts()
    assert {name: spark.read.parquet(f"{out}/{name}").count() for name in routes.index} == routes.to_dict()


def test_order_ingest_resumes_after_restart(spark, data_root):
    src = data_sets(data_root)[0]
    feed = arrow_table(data_root, "order_feed")
    out = tempfile.mkdtemp(prefix="ingest-")
    root = spool(feed, "order_feed", "seq", 4, stop=2)
    orders.order_feed_ingest(spark, root, output=out, max_files_per_trigger=1)
    spool(feed, "order_feed", "seq", 4, root=root, start=2)
    got = orders.order_feed_ingest(spark, root, output=out, max_files_per_trigger=1)
    expected = brute.valid_orders(src)
    assert_same_rows(got, expected, ["seq", "order_id", "amount", "status", "create_time", "operate_time"])


def test_word_count_resumes_after_restart(spark, data_root):
    src = data_sets(data_root)[0]
    lines = arrow_table(data_root, "text_lines")
    out = tempfile.mkdtemp(prefix="words-")
    root = spool(lines, "text_lines", "line_id", 4, stop=1)
    streams.stream_resume_word_count(spark, root, output=out)
    spool(lines, "text_lines", "line_id", 4, root=root, start=1)
    got = streams.stream_resume_word_count(spark, root, output=out)
    assert_same_rows(got, brute.word_count(src, keep_empty=False))


def test_sensor_file_sink_and_topic_agree(spark, data_root):
    root = data_sets(data_root)[0]
    lines = sorted(r.line for r in streams.sensor_file_sink(spark, root).collect())
    topic = sorted(r.value for r in streams.sensor_topic_publish(spark, root).collect())
    assert lines == topic and all(l.startswith("SensorReading(") for l in lines[:10])


def test_window_job_stream_equals_batch(spark, data_root):
    df = small_readings(data_root)
    batch_df = spark.createDataFrame(df.to_pandas(), schema="seq long, sensor_id string, ts long, temperature double")
    expected = sensors.window_min_accepted(batch_df).toPandas()
    expected_late = sensors.late_readings(batch_df).toPandas()
    for n_files, width in ((1, None), (3, None), (5, 50_000)):
        root = spool(df, "sensor_readings", "seq", n_files, mixed=True)
        out = tempfile.mkdtemp(prefix="windows-")
        got = streams.sensor_window_min(spark, root, output=out, max_files_per_trigger=1, block_width=width)
        assert_same_rows(got, expected)
        assert_same_rows(spark.read.parquet(f"{out}/late"), expected_late)


def test_line_counts_of_the_last_window_add_and_subtract(spark, data_root):
    root = spool(arrow_table(data_root, "text_lines"), "text_lines", "arrived_at", 5, mixed=True)
    assert_same_rows(streams.line_window_counts_keep_zero(spark, root, max_files_per_trigger=1),
                     brute.line_window_counts_keep_zero(data_sets(data_root)[0]))


def test_custom_source_reads_every_row_once(spark, data_root):
    df = small_readings(data_root)
    root, out = spool(df, "sensor_readings", "seq", 3, stop=2), tempfile.mkdtemp(prefix="source-")
    streams.custom_source_readings(spark, root, output=out)
    spool(df, "sensor_readings", "seq", 3, root=root, start=2)
    assert_same_rows(streams.custom_source_readings(spark, f"file://{root}", checkpoint=f"{out}/other"), df.to_pandas())
    assert_same_rows(streams.custom_source_readings(spark, root, output=out), df.to_pandas())


def test_timer_stream_equals_batch(spark, data_root):
    root = data_sets(data_root)[0]
    expected = sensors.sensor_timer_fires(spark, root).toPandas()
    assert_same_rows(streams.sensor_timer_fires_stream(spark, root), expected)


def test_alerts_of_late_files_and_restarts(spark, data_root):
    df = small_readings(data_root)
    rising, out = tempfile.mkdtemp(prefix="rising-"), tempfile.mkdtemp(prefix="jumps-")
    root = spool(df, "sensor_readings", "seq", 6, start=3)  # the second half comes first
    for _ in range(2):
        jumps = streams.sensor_jump_alert_stream(spark, root, output=out, max_files_per_trigger=1, block_width=50_000)
        rises = streams.sensor_rising_alert(spark, root, output=rising, max_files_per_trigger=2,
                                              block_width=50_000)
        spool(df, "sensor_readings", "seq", 6, root=root, stop=3)
    assert_same_rows(jumps, brute.sensor_jump_alert(data_sets(data_root)[0]))
    assert_same_rows(rises, brute.rising_alerts(df.to_pandas()))


def test_alerts_of_readings_that_arrive_in_many_parts(spark, data_root, monkeypatch):
    for name, size in (("ARRIVED", 300), ("LEAVING", 5), ("STEPS", 7)):
        monkeypatch.setattr(ordered, name, size)
    df = small_readings(data_root)
    root = spool(df, "sensor_readings", "seq", 2, mixed=True)
    jumps = streams.sensor_jump_alert_stream(spark, root, max_files_per_trigger=1, block_width=50_000)
    assert_same_rows(jumps, brute.sensor_jump_alert(data_sets(data_root)[0]))
    assert_same_rows(streams.sensor_rising_alert(spark, root, max_files_per_trigger=1, block_width=50_000),
                     brute.rising_alerts(df.to_pandas()))


def test_state_profile_goes_on_from_stored_state(spark):
    nan, inf, out = float("nan"), float("inf"), tempfile.mkdtemp(prefix="profile-")
    rows = [(5, "a", 50, 20.5), (9, "a", None, -0.5), (7, "a", 70, 20.0), (8, "b", 1, None), (6, "a", 60, nan),
            (11, "a", 110, -inf), (10, "A", 100, 3.0), (9, "a", None, -0.5), (12, "a", 120, None)]
    columns = {"seq": pa.int64(), "sensor_id": pa.string(), "ts": pa.int64(), "temperature": pa.float64()}
    table = pa.table([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], list(columns))
    root = tempfile.mkdtemp(prefix="spool-")
    os.makedirs(f"{root}/sensor_readings.parquet")
    for part, stop in enumerate((4, 9)):
        pq.write_table(table.slice(part * 4, stop - part * 4), f"{root}/sensor_readings.parquet/{part}.parquet")
        got = streams.sensor_state_profile(spark, root, output=out)
    assert sorted((tuple(r) for r in got.collect())) == [
        ("A", 1, 3.0, 100, 1, [(3, 1)], 3.0, 3.0, 3.0),
        ("a", 7, -0.5, None, 4, [(-1, 2), (20, 2)], 39.5, 20.5, -0.5),
        ("b", 1, None, None, 0, [], None, None, None)]


def test_readings_reach_keyed_state_packed(spark):
    readings = spark.range(3000).selectExpr("id as seq", "if(id % 3 = 0, null, id) as ts", "id / 2 as temperature",
                                            "if(id < 2900, 'a', null) as sensor_id").coalesce(1)
    rows = packed.pack(readings).toPandas()
    assert len(rows) == 13 and rows["sensor_id"].isna().sum() == 1
    got = packed.unpack(rows)
    assert got["seq"].tolist() == list(range(3000)) and got["temperature"].tolist() == [k / 2 for k in range(3000)]
    assert got["timed"].tolist() == [k % 3 > 0 for k in range(3000)]


def test_jobs_can_be_called_again(spark, data_root):
    source, out = data_sets(data_root)[0], tempfile.mkdtemp(prefix="again-")
    for _ in range(2):
        assert_same_rows(orders.order_revenue(spark, source, checkpoint=f"{out}/revenue"), brute.order_revenue(source))
        assert_same_rows(orders.order_refunds(spark, source, checkpoint=f"{out}/refunds"), brute.order_refunds(source))
        latest = streams.sensor_latest_upsert(spark, source, output=f"{out}/latest")
        assert_same_rows(latest, sensors.latest_per_sensor(sensors.readings(spark, source)).withColumnRenamed(
            "sensor_id", "id").toPandas())


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark):
    folder, size = tempfile.mkdtemp(prefix="files-"), "spark.sql.files.maxPartitionBytes"
    texts = {"a/b.txt": [f"line {k}" * (k % 7) for k in range(3000)], "c d.txt": ["", "x", ""], "e.txt": []}
    for name, lines in texts.items():
        path = f"{folder}/source_file={name.replace('/', '%2F')}"
        os.makedirs(path)
        with open(f"{path}/part-0.txt", "w") as file:
            file.writelines(f"{line}\n" for line in lines)
    before = spark.conf.get(size)
    spark.conf.set(size, "4096")
    try:
        got = streams.stream_file_lines(spark, folder, max_files_per_trigger=1).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(map(tuple, got)) == sorted(
        (name, k + 1, line) for name, lines in texts.items() for k, line in enumerate(lines))


def test_window_job_emits_the_windows_that_a_batch_touches(spark):
    root, out = tempfile.mkdtemp(prefix="spool-"), tempfile.mkdtemp(prefix="windows-")
    os.makedirs(f"{root}/sensor_readings.parquet")
    # Made up for the test: one reading comes twice, one too late for its window, one without a time.
    parts = [[(1, "a", 100, 5.0), (2, "b", 100, None), (2, "b", 100, None), (3, "a", 4000, 7.0)],
             [(4, "a", 101, 1.0), (5, "c", 10, 2.0), (6, "a", 4001, 6.0), (7, "a", None, 0.0)]]
    for part, rows in enumerate(parts):
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.float64()))]
        path = f"{root}/sensor_readings.parquet/{part}.parquet"
        pq.write_table(pa.table(columns, ["seq", "sensor_id", "ts", "temperature"]), path)
        os.utime(path, (1_000_000 + part, 1_000_000 + part))
    got = streams.sensor_window_min(spark, root, output=out, max_files_per_trigger=1)

    def rows(df, *first):
        return sorted(tuple(r) for r in df.selectExpr(
            *first, "sensor_id", "unix_seconds(window_start)", "min_temperature", "last_ts", "n").collect())
    kept = [("a", 90, 5.0, 100, 1), ("b", 90, None, 100, 2)]
    assert rows(got) == [kept[0], ("a", 3990, 6.0, 4001, 2), kept[1]]
    assert rows(spark.read.parquet(f"{out}/updates"), "batch_id") == [
        (0, *kept[0]), (0, "a", 3990, 7.0, 4000, 1), (0, *kept[1]),
        (1, *kept[0]), (1, "a", 3990, 6.0, 4001, 2), (1, "c", 0, None, None, 0)]
    assert sorted(r.seq for r in spark.read.parquet(f"{out}/late").collect()) == [4, 5]


class StateInMemory:
    """Keyed state of one sensor that notes which values were asked for."""

    def __init__(self):
        self.values, self.asked = {}, []

    def getMapState(self, name, *schemas):
        return self.Map(self, name)

    def getValueState(self, name, schema):
        return None

    class Map:
        def __init__(self, state, name):
            self.state, self.name, self.values = state, name, state.values.setdefault(name, {})

        def updateValue(self, key, value):
            self.values[key] = value

        def getValue(self, key):
            self.state.asked.append((self.name, key))
            return self.values.get(key)

        def iterator(self):
            return iter(list(self.values.items()))


def test_alerts_ask_the_state_only_for_what_earlier_batches_left():
    def batch(state, readings):
        alerts = ordered.OrderedAlerts(ordered.jumps, 10.0, ["seq", "sensor_id", "before", "now", "holds"], 10, False)
        alerts.init(state)
        rows = np.array([(seq, 0, t, True) for seq, t in readings], packed.READINGS)
        frames = alerts.handleInputRows(("a",), iter([pd.DataFrame({"rows": [rows.tobytes()]})]), None)
        return sorted((r.seq, r.holds) for frame in frames for r in frame.itertuples())

    state = StateInMemory()
    assert batch(state, [(21, 50.0), (1, 0.0), (2, 20.0), (12, 20.0)]) == [(2, True), (21, True)]
    assert state.asked == []
    # A late reading brings an alert of its own and voids that of the next block.
    assert batch(state, [(13, 45.0)]) == [(13, True), (21, False)]
    assert state.asked == [("readings", (1, 0)), ("readings", (1, 1)), ("given", (1,)), ("readings", (2, 0)), ("given", (2,))]
