"""Small hand-made cases for the operators and column functions, including edge cases."""

import tempfile

import pytest
from pyspark.sql import functions as F
from larkspur.functions.orders import parse_order_lines
from larkspur.functions.text import split_keep_inner, split_non_empty
from larkspur.operators import aggregates as agg
from larkspur.operators import layout, sets
from larkspur.operators.alerts import rising_alerts
from larkspur.operators.joins import cogroup_lists, join
from larkspur.operators.lateness import label_lateness
from larkspur.operators.ranking import top_k_per_group, with_position
from larkspur.plans import sensors
from larkspur.plans.clicks import register_city_remark


def test_split_keeps_inner_and_leading_empties(spark):
    df = spark.createDataFrame([("a  b",), ("",), ("   ",), (" a b  ",), ("a\tb ",), (None,)], "line string")
    got = [r[0] for r in df.select(split_keep_inner(F.col("line"), " ")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a", "b"], ["a\tb"], None]
    got = [r[0] for r in df.select(split_non_empty(F.col("line"), " ")).collect()]
    assert got == [["a", "b"], [], [], ["a", "b"], ["a\tb"], None]


def test_split_on_multi_character_delimiter(spark):
    df = spark.createDataFrame([("a||b||||",), ("||a",)], "line string")
    got = [r[0] for r in df.select(split_keep_inner(F.col("line"), "||")).collect()]
    assert got == [["a", "b"], ["", "a"]]


def test_order_line_validation(spark):
    # Made-up order lines for the test: valid, short, bad amount, bad status, trailing comma, 21 fields.
    base = ["7", "n", "p", "12.50", "1002", "9", "addr", "", "", "d", "2024-03-01 10:00:00",
            "", "2024-03-01 11:00:00", "", "", "u", "3", "0.00", "12.50", "5.00"]
    lines = [",".join(base), ",".join(base[:9]), ",".join(base[:3] + ["N/A"] + base[4:]),
             ",".join(base[:4] + ["1007"] + base[5:]), ",".join(base) + ",", ",".join(base[:6] + ["x,y"] + base[7:])]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "seq long, line string")
    got = {r.seq: r.reject_reason for r in parse_order_lines(df).collect()}
    assert got == {0: None, 1: "field_count", 2: "amount", 3: "status", 4: None, 5: "field_count"}
    row = parse_order_lines(df).filter("seq = 0").first()
    assert row.operate_time is None and str(row.amount) == "12.50" and row.province_id == 3


def test_subtract_keeps_left_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,), (3,), (3,), (None,)], "v int")
    b = spark.createDataFrame([(3,)], "v int")
    assert sorted(r.v for r in sets.subtract_keep_duplicates(a, b).collect() if r.v is not None) == [1, 1]
    assert sets.subtract_keep_duplicates(a, b).filter("v is null").count() == 1


def test_zip_pairs_by_position_and_rejects_unequal_sizes(spark):
    a = spark.createDataFrame([(i,) for i in [1, 2, 3, 4]], "x int")
    b = spark.createDataFrame([(i,) for i in [3, 4, 5, 6]], "y int")
    got = sorted((r.a_x, r.b_y) for r in sets.zip_by_position(a, ["x"], b, ["y"]).collect())
    assert got == [(1, 3), (2, 4), (3, 5), (4, 6)]
    with pytest.raises(ValueError):
        sets.zip_by_position(a, ["x"], b.limit(3), ["y"])


def test_union_and_intersect(spark):
    a = spark.createDataFrame([(i,) for i in [1, 2, 3, 4]], "v int")
    b = spark.createDataFrame([(i,) for i in [3, 4, 5, 6]], "v int")
    assert sets.union_all(a, b).count() == 8
    assert sorted(r.v for r in sets.intersect_distinct(a, b).collect()) == [3, 4]


def test_positions_are_gap_free_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 1000)
    got = with_position(df, ["k", "id"]).select("k", "position").toPandas().sort_values("k")
    assert list(got.position) == list(range(1, 1001))


def test_rank_tie_at_three_keeps_both(spark):
    df = spark.createDataFrame([("a", "p", 9), ("a", "q", 8), ("a", "r", 7), ("a", "s", 7), ("a", "t", 1)],
                               "g string, item string, n int")
    got = sorted(r.item for r in top_k_per_group(df, "g", [F.col("n").desc()], 3).collect())
    assert got == ["p", "q", "r", "s"]


def test_integer_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-3,), (-4,)], "v long")
    assert df.agg(agg.integer_mean("v").alias("m")).first().m == -3
    df = spark.createDataFrame([(20,), (21,), (25,), (None,)], "v long")
    assert df.agg(agg.integer_mean("v").alias("m")).first().m == 22


def test_keyed_aggregates_with_buckets(spark):
    # (a,1),(a,2) in bucket 0; (b,1),(a,3) in bucket 1
    df = spark.createDataFrame([("a", 1.0, 0), ("a", 2.0, 0), ("b", 1.0, 1), ("a", 3.0, 1)], "k string, v double, b int")
    got = {r.k: r.value for r in agg.max_per_bucket_sum(df, "k", F.col("b"), "v").collect()}
    assert got == {"a": 5.0, "b": 1.0}
    got = {r.k: r.value for r in agg.seeded_sum_per_key(df, "k", F.col("b"), "v", 10.0).collect()}
    assert got == {"a": 26.0, "b": 11.0}
    folded = agg.seeded_fold(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double"), "v", 2, 10.0)
    assert folded.first().total == 40.0


def test_sorted_values_per_key_keeps_repeats_and_nulls_last(spark):
    df = spark.createDataFrame([("s", 3.0), ("s", 1.0), ("s", None), ("s", 3.0), ("t", 2.0)], "k string, v double")
    got = {r.k: (r.vals, r.n) for r in agg.sorted_values_per_key(df, "k", "v", "vals").collect()}
    assert got == {"s": ([1.0, 3.0, 3.0, None], 4), "t": ([2.0], 1)}


def test_cogroup_gives_empty_list_for_missing_side(spark):
    a = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "d")], "k int, v string")
    b = spark.createDataFrame([(1, "4"), (2, "5")], "k int, w string")
    got = {r.k: (r.vs, r.ws) for r in cogroup_lists(a, b, "k", "v", "w", "vs", "ws").collect()}
    assert got[3] == (["c", "d"], [])
    assert got[1] == (["a"], ["4"])


def test_left_join_keeps_unmatched_and_null_safe_option(spark):
    a = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "k int, v string")
    b = spark.createDataFrame([(1, 4), (2, 5), (None, 6)], "k int, w int")
    assert join(a, b, "k", "left").count() == 4
    assert join(a, b, "k", "left").filter("w is null").count() == 2
    assert join(a, b, "k", "inner", null_safe=True).count() == 3


def test_city_remark_function(spark):
    register_city_remark(spark)
    cases = {"A 4": [("A", 4)], "A 2 B 1": [("A", 2), ("B", 1)], "A3B2C1": [("A", 3), ("B", 2), ("C", 1)],
             "tie": [("A", 1), ("B", 1), ("C", 1)]}
    expected = {"A 4": "A 100%", "A 2 B 1": "A 66%,B 33%", "A3B2C1": "A 50%,B 33%,其他 17%",
                "tie": "A 33%,B 33%,其他 34%"}
    for name, counts in cases.items():
        arr = ",".join(f"named_struct('city', '{c}', 'n', CAST({n} AS BIGINT))" for c, n in counts)
        assert spark.sql(f"SELECT city_remark(array({arr})) AS r").first().r == expected[name]


def test_rising_alert_examples(spark):
    def alerts(pairs, chunk_width=2):
        rows = [(i, "s", ts, float(t)) for i, (ts, t) in enumerate(pairs)]
        df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temperature double")
        return sorted((r.armed_seq, r.armed_at, r.fired_at) for r in rising_alerts(df, 10, chunk_width).collect())

    assert alerts([(0, 1), (1, 2), (5, 2), (12, 3)]) == [(1, 1, 11)]
    assert alerts([(0, 1), (1, 2), (5, 1), (12, 1)]) == []
    # A due timer fires before the fall that would disarm it, and a later rise arms the next.
    assert alerts([(0, 1), (1, 2), (11, 1), (12, 3), (30, 3)]) == [(1, 1, 11), (3, 12, 22)]


def test_lateness_labels(spark):
    # window 15 s, disorder 3 s, lateness 60 s: a row at second 1 after seeing 17, 18, 77, 78
    for seen, late in [(17, False), (18, False), (77, False), (78, True)]:
        df = spark.createDataFrame([(1, "s", seen, 1.0), (2, "s", 1, 2.0)], "seq long, sensor_id string, ts long, temperature double")
        row = label_lateness(df, "seq", "ts", 15, 3, 60).filter("seq = 2").first()
        assert row.too_late == late, seen


def test_lateness_with_known_earlier_chunks_reads_rows_once(spark):
    rows = [(i, "s", ts) for i, ts in enumerate([100, 300, 90, None, 299, 150, 500, 310])]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long").filter("ts is not null")
    prior = F.when(F.col("seq") >= 6, 300).when(F.col("seq") >= 3, 300)
    alone = label_lateness(df, "seq", "ts", 15, 3, 60, 3)
    told = label_lateness(df, "seq", "ts", 15, 3, 60, 3, prior=prior)
    assert sorted(map(tuple, told.collect())) == sorted(map(tuple, alone.collect()))
    assert [r.seq for r in told.filter("too_late").orderBy("seq").collect()] == [2, 5, 7]
    scans = [df._jdf.queryExecution().sparkPlan().toString().count("Scan ") for df in (alone, told)]
    assert scans == [2, 1]


def test_jump_of_exactly_ten_is_no_alert(spark):
    df = spark.createDataFrame([(1, "a", 1, 10.0), (2, "a", 2, 20.0), (3, "a", 3, 30.5), (4, "b", 4, 50.0)],
                               "seq long, sensor_id string, ts long, temperature double")
    got = [(r.seq, r.prev_temperature) for r in sensors.jump_alerts(df, 10.0).collect()]
    assert got == [(3, 20.0)]


def test_sensor_examples(spark):
    rows = [(1, "sensor_1", 100, 31.5), (2, "sensor_2", 101, 12.0), (3, "sensor_3", 103, 4.5),
            (4, "sensor_12", 110, 44.0), (5, "sensor_12", 111, 46.5), (6, "sensor_12", 112, 42.0),
            (7, "sensor_12", 120, 45.0)]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temperature double")
    assert sensors.high_low(df, routes=("high",)).count() == 5
    assert sensors.prefix_filter(df, "sensor_1").count() == 5
    got = [r.min_temperature for r in sensors.running_min_latest(df).filter("sensor_id = 'sensor_12'").orderBy("seq").collect()]
    assert got == [44.0, 44.0, 42.0, 42.0]
    latest = {r.sensor_id: r.temp for r in sensors.latest_per_sensor(df).collect()}
    assert len(latest) == 4 and latest["sensor_12"] == 45.0
    assert sensors.jump_alerts(df).count() == 0


def test_merge_count_maps_adds_per_word(spark):
    df = spark.createDataFrame([({"hello": 2, "you": 1},), ({"hello": 1, "are": 3},)], "m map<string,bigint>")
    got = {r.key: r.value for r in agg.merge_count_maps(df, "m").collect()}
    assert got == {"hello": 3, "you": 1, "are": 3}


def test_sum_and_count_per_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("a", 3), (None, 4)], "k string, v long")
    assert {r.k: r.total for r in agg.sum_per_key(df, "k", "v").collect()} == {"a": 6, "b": 1, None: 4}
    assert {r.k: r.n for r in agg.count_by(df, "k").collect()} == {"a": 3, "b": 1, None: 1}


def test_gathered_rows_take_more_tasks_when_there_are_more(spark):
    rows = spark.range(100).selectExpr("id % 7 as k")
    assert layout.gather(rows, 50 * layout.ROWS_PER_TASK, "k").rdd.getNumPartitions() == 50
    assert layout.gather(rows, 100, "k").groupBy("k").count().count() == 7


def test_positions_of_equal_rows(spark):
    df = spark.createDataFrame([(k,) for k in (5, 3, None, 5, 9, 5, None)], "k long").repartition(3)
    got = sorted(tuple(r) for r in with_position(df, ["k"], "first", copies="n").fillna(0).select("k", "first", "n").collect())
    assert got == [(0, 1, 2), (0, 1, 2), (3, 3, 1), (5, 4, 3), (5, 4, 3), (5, 4, 3), (9, 7, 1)]


def test_positions_of_many_rows_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 10)
    placed = with_position(spark.range(1000).selectExpr("999 - id as k"), ["k"], n_rows=1000)
    assert placed.rdd.getNumPartitions() == 100
    assert placed.filter("position = k + 1").count() == 1000


def test_repeated_readings_are_paired_at_each_of_their_places(spark):
    root = tempfile.mkdtemp(prefix="readings-")
    # Made up for the test: seq 2 comes twice at other times, seq 4 twice at the same, one is unknown.
    rows = [(1, 50), (2, 20), (2, 90), (3, None), (4, 40), (4, 40), (None, 30), (5, 10)]
    spark.createDataFrame([(seq, "s", ts, 1.0) for seq, ts in rows], "seq long, sensor_id string, ts long, temperature double"
                          ).write.parquet(f"{root}/sensor_readings.parquet")
    timed = [r for r in rows if r[1] is not None]
    by_arrival = sorted((seq or 0) for seq, _ in timed)
    by_time = [seq or 0 for seq, _ in sorted(timed, key=lambda r: (r[1], r[0] or 0))]
    places = [(seq, a, b) for a, seq in enumerate(by_arrival, 1) for b, other in enumerate(by_time, 1) if seq == other and seq]
    expected = [(a, seq, other, b - a) for seq, a, b in places for other, _, at in places if at == a]
    got = [tuple(r) for r in sensors.readings_zip_sorted(spark, root).collect()]
    assert sorted(got) == sorted(expected) and len(got) > len(timed)
