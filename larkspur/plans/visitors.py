"""What visitors of the shop do: active and new users per day, interests, products bought together.

Log records may be shipped twice; records with the same action_id count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.session import work_dir
from larkspur.sinks.merge import MergeLog
from larkspur.streaming.runner import drain, read_written, write_batch
from larkspur.tables import read_table, read_table_stream

DAY = "visit_date string, actions bigint, sessions bigint, active_users bigint, new_users bigint"
FACTS = "action_id bigint, session_id string, user_id bigint, batch_id bigint, visit_date string"
FIRSTS = "user_id bigint, first_day string, before string, batch_id bigint"


def _ids(text: Column) -> Column:
    """The integers of a comma-separated list; none for null or empty text."""
    return F.transform(F.filter(F.split(text, ","), lambda x: F.trim(x) != ""), lambda x: F.trim(x).cast("bigint"))


# --- active users per day, kept up to date by a stream -------------------------------------

class DailyUsers:
    """Exact counts per day over a stream whose rows may come in any order.

    Each batch stores its distinct actions by day, and the users whose first day it
    found or moved. Only days that it touches are counted again: from their own
    actions, and from how many users each batch has brought to a day or taken from it.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base
        self.published = MergeLog(spark, f"{base}/published", key="visit_date", order="visit_date", schema=DAY)

    def _facts(self, upto: int | None) -> DataFrame:
        facts = self.spark.read.schema(FACTS).parquet(f"{self.base}/facts")
        return facts if upto is None else facts.filter(F.col("batch_id") <= upto)

    def _firsts(self) -> DataFrame:
        found = read_written(self.spark, f"{self.base}/firsts", FIRSTS)
        return self.spark.createDataFrame([], FIRSTS) if found is None else found

    def count(self, days: list[str], upto: int | None = None) -> DataFrame:
        """The counts of ``days`` as of batch ``upto`` (or of now)."""
        active = (self._facts(upto).filter(F.col("visit_date").isin(days)).groupBy("visit_date")
                  .agg(F.countDistinct("action_id").alias("actions"), F.countDistinct("session_id").alias("sessions"),
                       F.countDistinct("user_id").alias("active_users")))
        moved = self._firsts() if upto is None else self._firsts().filter(F.col("batch_id") <= upto)
        change = F.explode(F.array(F.struct(F.col("first_day").alias("visit_date"), F.lit(1).alias("n")),
                                   F.struct(F.col("before").alias("visit_date"), F.lit(-1).alias("n"))))
        new = moved.select(change.alias("c")).select("c.*").groupBy("visit_date").agg(F.sum("n").alias("new_users"))
        return active.join(new, "visit_date", "left").fillna(0, ["new_users"])

    def last_day(self, before: int | None = None) -> str | None:
        """The latest day seen, or seen before a batch."""
        facts = self._facts(None if before is None else before - 1)
        return facts.agg(F.max("visit_date")).first()[0]

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch, and publish the closed days that it changes or closes."""
        (batch.select("action_id", "session_id", "user_id", "visit_date").distinct().hint("rebalance", "visit_date")
         .write.mode("overwrite").partitionBy("visit_date").parquet(f"{self.base}/facts/batch_id={batch_id}"))
        arrived = self._facts(None).filter(F.col("batch_id") == batch_id)
        earlier = self._firsts().filter(F.col("batch_id") < batch_id)
        days = arrived.groupBy("user_id").agg(F.min("visit_date").alias("first_day"))
        known = earlier.groupBy("user_id").agg(F.min("first_day").alias("before"))
        moved = days.join(known, "user_id", "left").filter("before is null or first_day < before")
        write_batch(moved.select("user_id", "first_day", "before"), f"{self.base}/firsts", batch_id)
        moved = self._firsts().filter((F.col("batch_id") == batch_id) & F.col("before").isNotNull())
        touched = arrived.select("visit_date").union(moved.select("before")).distinct()
        last = self.last_day()
        changed = {r[0] for r in touched.collect()} | {self.last_day(batch_id)}
        self.published.put(self.count(sorted(d for d in changed if d is not None and d < last), batch_id), batch_id)

    def read(self) -> DataFrame:
        """All days: those published, and the last one, which is still open."""
        last = self.last_day()
        return self.published.read().unionByName(self.count([] if last is None else [last])).select(
            *(c.split()[0] for c in DAY.split(", ")))


def daily_active_users(spark: SparkSession, root: str, checkpoint: str | None = None, output: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Actions, sessions, active users and new users per day from the stream of actions.

    A day is published once an action of a later day arrives, and again when late rows
    change it. Called again with the same ``output``, the stream goes on where it stopped.
    """
    base = output or work_dir(spark, "daily_active_users")
    days = DailyUsers(spark, base)
    drain(read_table_stream(spark, root, "user_visit_action", max_files_per_trigger),
          checkpoint or f"{base}/checkpoint", foreach_batch=days.add)
    return days.read()


# --- interests and baskets ------------------------------------------------------------------

USER_INTEREST_PROFILE_SQL = """
WITH actions AS (SELECT DISTINCT ON (action_id) * FROM user_visit_action),
named AS (
  SELECT user_id, click_category_id AS category_id FROM actions WHERE click_category_id > -1
  UNION ALL
  SELECT user_id, CAST(unnest(string_split(ids, ',')) AS BIGINT) FROM (
    SELECT user_id, order_category_ids AS ids FROM actions UNION ALL SELECT user_id, pay_category_ids FROM actions)
  WHERE ids <> ''),
counts AS (SELECT user_id, category_id, count(*) AS n FROM named GROUP BY ALL)
SELECT user_id, CAST(sum(n) AS BIGINT) AS named,
       list({'category_id': category_id, 'n': n} ORDER BY n DESC, category_id) AS interests
FROM counts GROUP BY user_id
"""


def user_interest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user, how often each product category was clicked, ordered or paid, strongest first.

    Counts are reduced per user and category before they are gathered, so a busy
    user's list is as long as the number of categories.
    """
    actions = read_table(spark, root, "user_visit_action").select(
        "action_id", "user_id", "click_category_id", "order_category_ids", "pay_category_ids").dropDuplicates(["action_id"])
    none = F.array().cast("array<bigint>")
    clicked = F.when(F.col("click_category_id") > -1, F.array("click_category_id"))
    named = F.concat(*(F.coalesce(c, none) for c in (clicked, _ids(F.col("order_category_ids")), _ids(F.col("pay_category_ids")))))
    counts = actions.select("user_id", F.explode(named).alias("category_id")).groupBy("user_id", "category_id").agg(
        F.count(F.lit(1)).alias("n"))
    strongest = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("m"), "category_id", "n")))
    return counts.groupBy("user_id").agg(F.sum("n").alias("named"), strongest.alias("s")).select(
        "user_id", "named", F.transform("s", lambda x: F.struct(x["category_id"].alias("category_id"), x["n"].alias("n")))
        .alias("interests"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH products AS (
  SELECT DISTINCT action_id, CAST(unnest(string_split(pay_product_ids, ',')) AS BIGINT) AS product
  FROM user_visit_action WHERE pay_product_ids <> ''),
sizes AS (SELECT product, count(*) AS baskets FROM products GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS together
  FROM products a JOIN products b ON a.action_id = b.action_id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, together, a.baskets AS baskets_a, b.baskets AS baskets_b,
       together * CAST((SELECT count(DISTINCT action_id) FROM products) AS DOUBLE) / (a.baskets * b.baskets) AS lift
FROM pairs JOIN sizes a ON a.product = product_a JOIN sizes b ON b.product = product_b
"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products paid for in one action, with their lift: how much more often than by chance.

    Pairs are formed inside a basket, which is one row, and counted before any shuffle.
    """
    baskets = (read_table(spark, root, "user_visit_action").select("action_id", "pay_product_ids")
               .filter("pay_product_ids <> ''").dropDuplicates(["action_id"])
               .select(F.array_sort(F.array_distinct(_ids(F.col("pay_product_ids")))).alias("basket"))
               .filter(F.size("basket") > 0))
    sizes = baskets.select(F.explode("basket").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count(F.lit(1)).cast("double")).first()[0]
    pairs = (baskets.select("basket", F.explode("basket").alias("product_a"))
             .select("product_a", F.explode(F.filter("basket", lambda b: b > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together")))
    of = lambda side: sizes.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}"))
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "together", "baskets_a", "baskets_b",
        (F.col("together") * total / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift"))


# --- visitors who come back -----------------------------------------------------------------

VISITOR_RETENTION_SQL = r"""
WITH visits AS (
  SELECT DISTINCT user_id, try_cast(visit_date AS DATE) AS day FROM user_visit_action
  WHERE user_id IS NOT NULL AND regexp_full_match(visit_date, '\d{4}-\d{2}-\d{2}') AND try_cast(visit_date AS DATE) IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM visits GROUP BY user_id),
cohorts AS (SELECT first_day, count(*) AS cohort FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS returned, any_value(cohort) AS cohort,
       count(*) / any_value(cohort) AS rate
FROM visits JOIN firsts USING (user_id) JOIN cohorts USING (first_day) GROUP BY ALL
"""


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen on a day, how many were back each number of days later.

    A user's days are reduced to a set before they are gathered, so a busy user's
    list is as long as the number of days. Rows without a user or a usable date are ignored.
    """
    text = F.when(F.col("visit_date").rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.col("visit_date"))
    visits = read_table(spark, root, "user_visit_action").select("user_id", text.try_cast("date").alias("day"))
    users = (visits.filter("user_id is not null and day is not null").groupBy("user_id")
             .agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days")))
    returned = (users.select("first_day", F.explode("days").alias("day"))
                .groupBy("first_day", F.datediff("day", "first_day").alias("days_later"))
                .agg(F.count(F.lit(1)).alias("returned")))
    # Every user counts on the first day itself, so that day's number is the cohort.
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_day"))
    return returned.withColumn("cohort", cohort).withColumn("rate", F.col("returned") / F.col("cohort"))
