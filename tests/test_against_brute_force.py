"""Each job against a row-by-row Python version, on the small data set and on
the copy with odd rows (nulls, repeated rows, repeated keys)."""

import pytest

import brute
from helpers import data_sets, assert_same_rows
from larkspur.plans import  sensors, text


def test_quantiles_within_rank_error(spark, data_root):
    for root in data_sets(data_root):
        got = sensors.sensor_temperature_quantiles(spark, root).toPandas()
        brute.sensor_temperature_quantiles_ok(root, got)


def test_hash_partitions_keep_rows_and_co_locate_sensors(spark, data_root):
    for root in data_sets(data_root):
        got = sensors.hash_partitioned_readings(spark, root, n_partitions=4).toPandas()
        assert_same_rows(got, brute.readings(root), ["seq", "sensor_id", "ts", "temperature"])
        assert got.groupby("sensor_id").p.nunique().max() == 1
        assert got.p.between(0, 3).all()
