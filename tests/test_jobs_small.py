"""Jobs on small tables built by the tests, with odd rows."""

import datetime

import pandas as pd
import pyarrow as pa

import brute
from helpers import data_sets, TEXT_SCHEMA, assert_same_rows, write_tables
from larkspur.plans import clicks, orders, sensors, text

T0 = datetime.datetime(2024, 3, 1, 0, 0, 0, tzinfo=datetime.timezone.utc)


def text_tables(lines):
    rows = [(i, f, n, T0 + datetime.timedelta(seconds=i), l) for i, (f, n, l) in enumerate(lines)]
    return write_tables({"text_lines": (rows, TEXT_SCHEMA)})


def test_token_length_filter_on_word_lists(spark):
    # Made-up word lists: tabs, trailing tab, empty tokens, Chinese words.
    root = text_tables([("wordlist/a.tsv", 1, "short\tlongerword\t\tabcdefgh\t"),
                        ("wordlist/a.tsv", 2, "测试测试测试测试\tx"),
                        ("corpus/b.txt", 1, "averyveryverylongword")])
    got = text.token_length_filter(spark, root)
    expected = pd.DataFrame([(0, 2, "longerword"), (0, 4, "abcdefgh"), (1, 1, "测试测试测试测试")],
                            columns=["line_id", "position", "token"])
    assert_same_rows(got, expected)


def test_word_count_split_rules(spark):
    root = text_tables([("c", 1, "Hello  hello "), ("c", 2, ""), ("c", 3, "   "), ("c", 4, " a\tb")])
    got = {r.word: r.n for r in text.word_count(spark, root).collect()}
    assert got == {"Hello": 1, "": 3, "hello": 1, "a\tb": 1}
    top = [(r.position, r.word, r["count"]) for r in text.top_words(spark, root, 2).orderBy("position").collect()]
    assert top == [(1, "Hello", 1), (2, "a\tb", 1)]


def test_whole_file_scan_keeps_empty_lines_in_place(spark):
    root = text_tables([("f", 2, ""), ("f", 1, "first"), ("f", 3, "third"), ("g", 1, "only")])
    got = {r.path: (r.content, r.n_lines) for r in text.whole_file_scan(spark, root).collect()}
    assert got == {"f": ("first\n\nthird", 3), "g": ("only", 1)}


def test_sampled_readings_is_a_stable_subset(spark, data_root):
    for root in data_sets(data_root):
        all_seq = {r.seq for r in sensors.readings(spark, root).select("seq").collect()}
        a = [r.seq for r in sensors.sampled_readings(spark, root).collect()]
        b = [r.seq for r in sensors.sampled_readings(spark, root).collect()]
        n = len(all_seq)
        assert sorted(a) == sorted(b) and set(a) <= all_seq and len(set(a)) == len(a)
        assert abs(len(a) - 0.4 * n) <= 5 * (n * 0.4 * 0.6) ** 0.5


def test_distinct_users_exact_when_small(spark, data_root):
    for root in data_sets(data_root):
        a = brute.load(root, "user_visit_action").merge(brute.load(root, "city_info"), on="city_id")
        exp = a.groupby("area", dropna=False).agg(actions=("user_id", "size"), users_approx=("user_id", "nunique"))
        assert_same_rows(clicks.distinct_users_per_area_approx(spark, root), exp.reset_index())


def test_order_cancel_export_and_routing(spark, data_root):
    for root in data_sets(data_root):
        v = brute.valid_orders(root)
        cancelled = v[v.status == "1003"]
        got = orders.order_cancel_export(spark, root).toPandas()
        assert sorted(got.id) == sorted(cancelled.order_id)
        assert got.unused_13.isna().all() and got.unused_14.isna().all()
        assert list(got.columns)[:5] == ["id", "consignee", "consignee_phone", "amount", "status"]
