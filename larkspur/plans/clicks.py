"""Click analytics over the shop's action log and its product and city tables.

Click facts (``user_visit_action`` rows with a product click) are large and
skewed on product and user; products and cities are small dimensions, joined
by broadcast after a size check. Every aggregate is a built-in with a partial
(map-side) phase, so hot products and users are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from larkspur.functions.orders import parse_utc_time, valid_order_lines
from larkspur.operators.joins import lookup_with_default
from larkspur.sources.catalog import register_tables, table_row_counts, use_database
from larkspur.tables import clicks, read_table

CLICK_TABLES = ["user_visit_action", "product_info", "city_info"]

# SQL function turning one product's per-city click counts into its remark:
# the two largest cities (ties by name) as 'name P%', P = floor(100 n / total),
# and, when more cities exist, '其他 R%' ("other") with R = 100 minus both shares.
CITY_REMARK_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION city_remark(counts ARRAY<STRUCT<city: STRING, n: BIGINT>>)
RETURNS STRING
RETURN (
  WITH ranked AS (
    SELECT
      slice(array_sort(counts, (a, b) ->
        CASE WHEN a.n > b.n THEN -1 WHEN a.n < b.n THEN 1
             WHEN a.city < b.city THEN -1 WHEN a.city > b.city THEN 1 ELSE 0 END), 1, 2) AS top2,
      aggregate(counts, CAST(0 AS BIGINT), (acc, e) -> acc + e.n) AS total
  ),
  shares AS (
    SELECT transform(top2, e -> named_struct('city', e.city, 'p', e.n * 100 DIV total)) AS parts
    FROM ranked
  )
  SELECT concat_ws(',',
    transform(parts, e -> concat(e.city, ' ', CAST(e.p AS STRING), '%')),
    CASE WHEN size(counts) > 2 THEN
      concat('其他 ', CAST(100 - aggregate(parts, CAST(0 AS BIGINT), (acc, e) -> acc + e.p) AS STRING), '%')
    END)
  FROM shares
)
"""

# Top three product names by clicks per area, in SQL over the catalog tables.
AREA_TOP_PRODUCTS_SQL = """
WITH joined AS (
  SELECT c.area, p.product_name, c.city_name
  FROM user_visit_action a
  JOIN product_info p ON a.click_product_id = p.product_id
  JOIN city_info c ON a.city_id = c.city_id
  WHERE a.click_product_id > -1
),
per_city AS (
  SELECT area, product_name, city_name, count(*) AS n
  FROM joined GROUP BY area, product_name, city_name
),
per_product AS (
  SELECT area, product_name, sum(n) AS click_count,
         city_remark(collect_list(named_struct('city', city_name, 'n', n))) AS city_remark
  FROM per_city GROUP BY area, product_name
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank
  FROM per_product
)
SELECT area, product_name, click_count, city_remark, rank FROM ranked WHERE rank <= 3
"""


def register_city_remark(spark: SparkSession) -> None:
    """Register ``city_remark`` as a SQL function in this session."""
    spark.sql(CITY_REMARK_FUNCTION)


def area_top_products(spark: SparkSession, root: str, database: str = "test") -> DataFrame:
    """Top three product names by clicks in each area, with the two leading
    cities of each product and their click shares.

    The three tables are read through a catalog database. Clicks are counted
    per (area, product, city) with partial aggregation; each product's city
    list is bounded by the number of cities, and the per-area ranking keeps
    only ranks up to three before the window sorts (WindowGroupLimit).
    """
    register_tables(spark, root, database, CLICK_TABLES)
    use_database(spark, database)
    register_city_remark(spark)
    return spark.sql(AREA_TOP_PRODUCTS_SQL)


def _click_dims(spark: SparkSession, root: str):
    actions = read_table(spark, root, "user_visit_action")
    products = read_table(spark, root, "product_info").select("product_id", "product_name")
    cities = read_table(spark, root, "city_info").select("city_id", "city_name", "area")
    return actions, products, cities


def click_details(spark: SparkSession, root: str) -> DataFrame:
    """Click facts joined to their product and city (inner joins)."""
    actions, products, cities = _click_dims(spark, root)
    facts = clicks(actions).select("action_id", "user_id", "action_time", "click_product_id", "city_id")
    joined = (facts.join(products, facts.click_product_id == products.product_id)
              .join(cities, "city_id"))
    return joined.select("action_id", "user_id", "action_time", "click_product_id", "product_name",
                         "city_id", "city_name", "area")


def clicks_per_city_product(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per (city_id, click_product_id); a null city is its own group."""
    facts = clicks(read_table(spark, root, "user_visit_action"))
    return facts.groupBy("city_id", "click_product_id").agg(F.count(F.lit(1)).alias("clicks"))


def product_click_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its click count looked up in a small per-product map; 0 when never clicked.

    The map has one entry per clicked product, so it is bounded by the product table.
    """
    facts = clicks(read_table(spark, root, "user_visit_action"))
    counts = (facts.groupBy(F.col("click_product_id").alias("product_id"))
              .agg(F.count(F.lit(1)).alias("clicks")))
    products = read_table(spark, root, "product_info").select("product_id", "product_name")
    return lookup_with_default(products, counts, "product_id", "clicks", 0).select(
        "product_id", "product_name", F.col("clicks").cast("bigint").alias("clicks"))


def hourly_clicks_per_area(spark: SparkSession, root: str) -> DataFrame:
    """Product clicks and distinct clicking users per area and UTC hour."""
    actions, _, cities = _click_dims(spark, root)
    facts = clicks(actions).select("user_id", "city_id", parse_utc_time(F.col("action_time")).alias("t"))
    facts = facts.filter(F.col("t").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("t")) / 3600) * 3600)
    joined = facts.join(cities.select("city_id", "area"), "city_id").withColumn("hour", hour)
    return joined.groupBy("area", "hour").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users"))


# Areas whose estimated distinct count is below this are recounted exactly.
EXACT_BELOW = 10_000


def distinct_users_per_area_approx(spark: SparkSession, root: str, log_entries: int = 14) -> DataFrame:
    """Actions (exact) and approximate distinct users per area, over all actions.

    A theta sketch keeps up to 2^``log_entries`` hashed users per area: it counts
    fewer users exactly and more within about one percent, at a fixed size.
    """
    actions, _, cities = _click_dims(spark, root)
    joined = actions.select("user_id", "city_id").join(cities.select("city_id", "area"), "city_id")
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_entries))
    return joined.groupBy("area").agg(F.count(F.lit(1)).alias("actions"), users.cast("bigint").alias("users_approx"))


# Default mapping of areas to output partitions; other areas go to the default partition.
AREA_PARTITIONS = {"north": 0, "east": 1}
DEFAULT_PARTITION = 2


def area_partition_rule(actions: DataFrame, cities: DataFrame, mapping: dict[str, int] | None = None,
                        default: int = DEFAULT_PARTITION) -> DataFrame:
    """Each action with its area and the output partition the mapping assigns."""
    mapping = AREA_PARTITIONS if mapping is None else mapping
    joined = actions.select("action_id", "city_id").join(cities.select("city_id", "area"), "city_id", "left")
    p = F.lit(default)
    for area, part in sorted(mapping.items(), key=lambda kv: kv[1], reverse=True):
        p = F.when(F.col("area") == area, F.lit(part)).otherwise(p)
    return joined.select("action_id", "city_id", "area", p.cast("int").alias("p"))


def rule_partitioned_clicks(spark: SparkSession, root: str, mapping: dict[str, int] | None = None,
                            default: int = DEFAULT_PARTITION, output: str | None = None) -> DataFrame:
    """Send actions to fixed output partitions by area; others to the default.

    The rows are written with one output partition (folder) per ``p`` and the
    written table is returned. Without ``output`` a fresh folder under the
    session's checkpoint folder is used.
    """
    from larkspur.session import work_dir
    from larkspur.operators.layout import write_partitioned_by
    actions, _, cities = _click_dims(spark, root)
    routed = area_partition_rule(actions, cities, mapping, default)
    out = output or work_dir(spark, "rule_partitioned_clicks")
    write_partitioned_by(routed, out, "p")
    return spark.read.parquet(out).select("action_id", "city_id", "area", F.col("p").cast("int"))


def catalog_tables(spark: SparkSession, root: str, database: str = "test") -> DataFrame:
    """Register the click tables in ``database``, make it current and list its tables with row counts."""
    register_tables(spark, root, database, CLICK_TABLES)
    use_database(spark, database)
    return table_row_counts(spark, database)


def click_trend(spark: SparkSession, root: str, bucket_seconds: int = 10, range_seconds: int = 60) -> DataFrame:
    """Clicks per bucket over the trailing range ending with the latest click's bucket,
    as (xtime 'mm:ss', yval text) chart points; empty buckets give '0'."""
    facts = clicks(read_table(spark, root, "user_visit_action"))
    secs = F.unix_seconds(parse_utc_time(F.col("action_time")))
    b = facts.select((F.floor(secs / bucket_seconds) * bucket_seconds).alias("b")).filter(F.col("b").isNotNull())
    counts = b.groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    n_buckets = range_seconds // bucket_seconds
    last = counts.agg(F.max("b").alias("last"))
    frame = last.select(F.explode(F.sequence(
        F.col("last") - (n_buckets - 1) * bucket_seconds, F.col("last"), F.lit(bucket_seconds).cast("bigint"))).alias("b"))
    points = frame.join(counts, "b", "left")
    start = F.timestamp_seconds(F.col("b"))
    return points.select(
        start.alias("bucket_start"),
        F.format_string("%02d:%02d", F.floor(F.pmod(F.col("b"), 3600) / 60), F.pmod(F.col("b"), 60)).alias("xtime"),
        F.coalesce(F.col("n"), F.lit(0)).cast("string").alias("yval"))


def clicking_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users who clicked a product and appear on a valid order line."""
    clickers = clicks(read_table(spark, root, "user_visit_action")).select("user_id").distinct()
    buyers = valid_order_lines(read_table(spark, root, "order_feed").select("line")).select("user_id").distinct()
    return clickers.join(buyers, "user_id", "left_semi")


def session_funnel(actions: DataFrame) -> DataFrame:
    """Per session: whether it searched, clicked a product, ordered and paid."""
    def some(flag) -> Column:
        return F.coalesce(F.max(flag), F.lit(False))

    return actions.groupBy("session_id").agg(
        some(F.col("search_keyword") != "").alias("searched"), some(F.col("click_product_id") > -1).alias("clicked"),
        some(F.col("order_product_ids") != "").alias("ordered"), some(F.col("pay_product_ids") != "").alias("paid"))


def click_funnel_per_session(spark: SparkSession, root: str) -> DataFrame:
    """How far each session came on the way from searching to paying."""
    return session_funnel(read_table(spark, root, "user_visit_action"))


def page_jumps(actions: DataFrame) -> DataFrame:
    """Per pair of pages: visits that went from one straight to the other, and their
    share of all views of the first. Repeated deliveries of an action count once."""
    views = actions.select("action_id", "session_id", "page_id", "action_time").dropDuplicates(["action_id"])
    onward = F.lead("page_id").over(Window.partitionBy("session_id").orderBy("action_time", "action_id"))
    jumps = (views.select(F.col("page_id").alias("from_page"), onward.alias("to_page")).filter("to_page is not null")
             .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("jumps")))
    seen = views.groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("from_views"))
    return jumps.join(seen, "from_page").select("from_page", "to_page", "jumps", "from_views",
                                                (F.col("jumps") / F.col("from_views")).alias("rate"))


def page_conversion(spark: SparkSession, root: str) -> DataFrame:
    """How often visitors go from one page straight to another."""
    return page_jumps(read_table(spark, root, "user_visit_action"))


def top_categories_with_sessions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most clicked, ordered and paid categories, each with the ``k`` sessions
    that clicked it most."""
    actions = read_table(spark, root, "user_visit_action").dropDuplicates(["action_id"])
    clicked = (actions.filter("click_category_id > -1")
               .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
               .agg(F.count(F.lit(1)).alias("session_clicks")))
    zero = F.lit(0).cast("bigint")

    def listed(column: str, name: str) -> DataFrame:
        held = F.array_distinct(F.transform(F.split(column, ","), lambda x: x.try_cast("bigint")))
        ids = actions.select(F.explode(held).alias("category_id"))
        return ids.filter("category_id is not null").groupBy("category_id").agg(F.count(F.lit(1)).alias(name))

    parts = (clicked.select("category_id", F.col("session_clicks").alias("clicks"), zero.alias("orders"),
                            zero.alias("payments"))
             .unionByName(listed("order_category_ids", "orders").select(
                 "category_id", zero.alias("clicks"), "orders", zero.alias("payments")))
             .unionByName(listed("pay_category_ids", "payments").select(
                 "category_id", zero.alias("clicks"), zero.alias("orders"), "payments")))
    rank = [F.desc("clicks"), F.desc("orders"), F.desc("payments"), F.asc("category_id")]
    top = (parts.groupBy("category_id").agg(*(F.sum(c).alias(c) for c in ("clicks", "orders", "payments")))
           .orderBy(*rank).limit(k)
           .withColumn("category_rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*rank))))
    best = Window.partitionBy("category_id").orderBy(F.desc("session_clicks"), "session_id")
    return (clicked.withColumn("session_rank", F.row_number().over(best)).filter(F.col("session_rank") <= k)
            .join(top, "category_id")
            .select("category_rank", "category_id", "clicks", "orders", "payments", "session_rank", "session_id",
                    "session_clicks"))
