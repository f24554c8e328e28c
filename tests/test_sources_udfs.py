"""File sources, delimited parsing and pandas-backed user functions."""

import hashlib
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

import brute
from helpers import assert_same_rows, data_sets
from larkspur.functions.delimited import parse_delimited
from larkspur.operators.udfs import flat_map, map_with_setup
from larkspur.plans import orders, sensors


def test_parse_delimited_by_position(spark):
    df = spark.createDataFrame([("kiln,500,21.5",), ("oven,x,9.25,,",), ("short",)], "line string")
    spec = {"id": (0, "string"), "ts": (1, "bigint"), "temperature": (2, "double")}
    got = [tuple(r) for r in parse_delimited(df, "line", ",", spec, 3).select("id", "ts", "temperature", "field_count_ok").collect()]
    assert got == [("kiln", 500, 21.5, True), ("oven", None, 9.25, True), ("short", None, None, False)]


def test_map_with_setup_runs_teardown(spark):
    df = spark.range(10).repartition(3)

    def add(resource, batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(id=batch["id"] + resource)

    got = sorted(r.id for r in map_with_setup(df, add, "id long", setup=lambda: 100).collect())
    assert got == list(range(100, 110))


def test_flat_map_emits_many_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, ""), (3, "d")], "k long, s string")
    out = flat_map(df, lambda s: [t for t in s.split(" ") if t], "s", "token", "string", keep=["k"])
    assert sorted((r.k, r.token) for r in out.collect()) == [(1, "a"), (1, "b"), (1, "c"), (3, "d")]


def test_pseudonyms_are_keyed_and_the_secret_is_wiped(spark, data_root):
    for root in data_sets(data_root):
        want = brute.valid_orders(root)
        lines = brute.load(root, "order_feed").set_index("seq").line
        fields = [brute.jsplit(lines[seq], ",") for seq in want.seq]
        key = lambda text: hashlib.md5(f"pepper{text}".encode()).hexdigest() if text else None
        want["customer_key"], want["phone_key"] = [key(f[5]) for f in fields], [key(f[2]) for f in fields]
        columns = ["seq", "order_id", "amount", "status", "create_time", "province_id", "customer_key", "phone_key"]
        got = orders.pseudonymised_orders(spark, root, "pepper")
        assert got.columns == columns
        assert_same_rows(got, want[columns])
    secret = orders.PseudonymKey(lambda: "made up for the test")
    secret.release()
    assert not any(secret.secret)


def test_selected_bucket_has_every_second_arrival(spark, data_root):
    for root in data_sets(data_root):
        want = brute.load(root, "sensor_readings")
        want = want[want.seq // 100 % 2 == 1]
        assert len(want)
        assert_same_rows(sensors.bucket_select_readings(spark, root), want)
