"""Visitor and settlement jobs against their reference SQL and plain Python, on two data sets."""

import os
import tempfile

import duckdb
import pytest

import brute
from helpers import assert_same_rows, data_sets
from larkspur.plans import oracle_sql, orders, visitors
from test_streams import arrow_table, spool

CASES = [
    (visitors.user_interest_profile, visitors.USER_INTEREST_PROFILE_SQL),
    (visitors.products_bought_together, visitors.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (visitors.visitor_retention, visitors.VISITOR_RETENTION_SQL),
    (orders.expired_unpaid_orders, oracle_sql.EXPIRED_UNPAID_ORDERS_SQL),
    (orders.daily_channel_settlement, oracle_sql.DAILY_CHANNEL_SETTLEMENT_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_its_sql(spark, data_root, job, sql):
    for root in data_sets(data_root):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in ("user_visit_action", "order_feed", "order_payments"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
        assert_same_rows(job(spark, root), con.execute(sql).df())


def test_retention_of_unusable_dates_and_repeated_rows(spark, tmp_path):
    visits = [(1, "2024-03-01"), (1, "2024-03-01"), (1, "2024-03-04"), (2, "2024-03-01"), (3, "2024-03-04"),
              (3, "2024-02-30"), (4, "2024-3-1"), (5, None), (None, "2024-03-01")]
    spark.createDataFrame(visits, "user_id long, visit_date string").write.parquet(f"{tmp_path}/user_visit_action.parquet")
    got = {(str(r.first_day), r.days_later, r.returned, r.cohort, r.rate) for r in visitors.visitor_retention(spark, str(tmp_path)).collect()}
    assert got == {("2024-03-01", 0, 2, 2, 1.0), ("2024-03-01", 3, 1, 2, 0.5), ("2024-03-04", 0, 1, 1, 1.0)}


def days(root):
    a = brute.load(root, "user_visit_action")
    out = a.groupby("visit_date").agg(actions=("action_id", "nunique"), sessions=("session_id", "nunique"),
                                      active_users=("user_id", "nunique"))
    out["new_users"] = a.groupby("user_id").visit_date.min().value_counts()
    return out.fillna({"new_users": 0}).reset_index()


def test_daily_users_of_late_files_and_restarts(spark, data_root):
    for source in data_sets(data_root):
        assert_same_rows(visitors.daily_active_users(spark, source), days(source))
    source, out = data_sets(data_root)[0], tempfile.mkdtemp(prefix="days-")
    actions = arrow_table(data_root, "user_visit_action")
    root = spool(actions, "user_visit_action", "visit_date", 6, start=3)  # the later days come first
    for _ in range(2):
        got = visitors.daily_active_users(spark, root, output=out, max_files_per_trigger=2)
        spool(actions, "user_visit_action", "visit_date", 6, root=root, stop=3)
    assert_same_rows(got, days(source))
    published = {r.visit_date for r in visitors.DailyUsers(spark, out).published.read().collect()}
    assert published == {d for d in days(source).visit_date if d < days(source).visit_date.max()}
