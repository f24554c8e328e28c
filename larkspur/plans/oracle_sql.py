"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant reads the input tables as views under their own names and
returns the job's columns; tests run it in DuckDB and compare with the
Spark job. Order lines are parsed in SQL by ``VALID_ORDER_LINES``.
"""

# Valid order lines: split on commas (trailing empty fields dropped), 20 fields,
# integer order and user ids, decimal amount, known status, parseable create time.
VALID_ORDER_LINES = r"""
valid_orders AS (
  SELECT seq, arrived_at, f[1] AS f0, f[4] AS f3, f[5] AS status, f[6] AS f5, f[11] AS f10, f[12] AS f11, f[13] AS f12,
         f[17] AS f16,
         CAST(f[1] AS BIGINT) AS order_id, CAST(f[6] AS BIGINT) AS user_id, CAST(f[4] AS DECIMAL(16,2)) AS amount
  FROM (
    SELECT seq, arrived_at,
      CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM order_feed
  )
  WHERE len(f) = 20
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[6], '[+-]?[0-9]+')
    AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND f[5] IN ('1001', '1002', '1003', '1004', '1005', '1006')
    AND regexp_full_match(f[11], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(f[11], '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
"""

CLICKS_PER_CITY_PRODUCT_SQL = """
SELECT city_id, click_product_id, count(*) AS clicks
FROM user_visit_action WHERE click_product_id > -1 GROUP BY city_id, click_product_id
"""

PRODUCT_CLICK_LOOKUP_SQL = """
SELECT p.product_id, p.product_name, coalesce(c.clicks, 0) AS clicks
FROM product_info p LEFT JOIN (
  SELECT click_product_id, count(*) AS clicks FROM user_visit_action
  WHERE click_product_id > -1 GROUP BY click_product_id) c ON p.product_id = c.click_product_id
"""

CLICK_DETAILS_SQL = """
SELECT a.action_id, a.user_id, a.action_time, a.click_product_id, p.product_name, a.city_id, c.city_name, c.area
FROM user_visit_action a JOIN product_info p ON a.click_product_id = p.product_id
JOIN city_info c ON a.city_id = c.city_id WHERE a.click_product_id > -1
"""

CLICKING_BUYERS_SQL = "WITH " + VALID_ORDER_LINES + """
SELECT DISTINCT a.user_id FROM user_visit_action a
WHERE a.click_product_id > -1 AND a.user_id IN (SELECT user_id FROM valid_orders)
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines) GROUP BY word
"""

KEYWORD_LINE_SEARCH_SQL = "SELECT line_id, line FROM text_lines WHERE strpos(line, 'stream') > 0"

LOG_URLS_SQL = """
SELECT line_id, f[7] AS url FROM (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                       ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM access_log)
WHERE len(f) >= 7
"""

TOP_URLS_SQL = """
SELECT row_number() OVER (ORDER BY hits DESC, url) AS position, url, hits FROM (
  SELECT url, count(*) AS hits FROM (""" + LOG_URLS_SQL + """) GROUP BY url)
ORDER BY hits DESC, url LIMIT 10
"""

LOG_DAY_FILTER_SQL = """
SELECT line_id, line FROM (
  SELECT line_id, line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                             ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM access_log)
WHERE len(f) >= 4 AND starts_with(f[4], '12/01/2024')
"""

DISTINCT_READINGS_SQL = """
SELECT min(seq) AS first_seq, sensor_id, ts, temperature, count(*) AS copies
FROM sensor_readings GROUP BY sensor_id, ts, temperature
"""

FIRST_ARRIVALS_SQL = """
SELECT seq, sensor_id, ts, temperature, row_number() OVER (ORDER BY seq) AS position
FROM sensor_readings ORDER BY seq LIMIT 10
"""

COLDEST_READINGS_SQL = """
SELECT seq, sensor_id, ts, temperature, row_number() OVER (ORDER BY temperature, seq) AS position
FROM sensor_readings WHERE temperature IS NOT NULL ORDER BY temperature, seq LIMIT 10
"""

BUCKET_MAX_SQL = """
SELECT seq % 2 AS bucket, max(temperature) AS max_temperature, count(*) AS n
FROM sensor_readings GROUP BY seq % 2
"""

BUCKET_SELECT_SQL = "SELECT seq, sensor_id, ts, temperature FROM sensor_readings WHERE (seq // 100) % 2 = 1"

BUCKET_ARRAYS_MAX_SUM_SQL = """
SELECT sum(m) AS total, count(*) AS n_buckets_used FROM (
  SELECT max(temperature) AS m FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY seq % 2)
"""

SEEDED_FOLD_TOTAL_SQL = """
SELECT coalesce(sum(temperature), 0) + 10.0 * 3 AS total, count(temperature) AS n FROM sensor_readings
"""

SENSOR_SEEDED_SUM_SQL = """
SELECT sensor_id, sum(temperature) AS value FROM sensor_readings
WHERE temperature IS NOT NULL GROUP BY sensor_id
"""

SENSOR_BUCKET_MAX_SUM_SQL = """
SELECT sensor_id, sum(greatest(m, 0.0)) AS value FROM (
  SELECT sensor_id, seq % 2 AS b, max(temperature) AS m FROM sensor_readings
  WHERE temperature IS NOT NULL GROUP BY sensor_id, seq % 2) GROUP BY sensor_id
"""

SENSOR_PREFIX_FILTER_SQL = """
SELECT seq, sensor_id, ts, temperature FROM sensor_readings WHERE starts_with(sensor_id, 'sensor_1')
"""

SENSOR_HIGH_LOW_SPLIT_SQL = """
SELECT seq, sensor_id, ts, temperature, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS route
FROM sensor_readings WHERE temperature IS NOT NULL
"""

SENSOR_WARNING_HEALTH_SQL = """
SELECT seq, sensor_id AS id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'warning' ELSE 'healthy' END AS status
FROM sensor_readings WHERE temperature IS NOT NULL
"""

SENSOR_TIMER_FIRES_SQL = """
SELECT sensor_id, ts + 60 AS fire_at, count(*) AS n_registrations FROM sensor_readings
WHERE ts IS NOT NULL GROUP BY sensor_id, ts + 60
HAVING ts + 60 <= (SELECT max(ts) FROM sensor_readings)
"""

SENSOR_RUNNING_MIN_LATEST_SQL = """
SELECT seq, sensor_id, ts, min(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM sensor_readings WHERE temperature IS NOT NULL
"""

SENSOR_JUMP_ALERT_SQL = """
SELECT seq, sensor_id, prev_temperature, temperature FROM (
  SELECT seq, sensor_id, temperature,
         lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_temperature
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE abs(temperature - prev_temperature) > 10
"""

SENSOR_LATEST_UPSERT_SQL = """
SELECT sensor_id AS id, arg_max(temperature, seq) AS temp FROM sensor_readings
WHERE temperature IS NOT NULL GROUP BY sensor_id
"""

STATUS_FREQUENCY_SQL = "WITH " + VALID_ORDER_LINES + " SELECT status, count(*) AS n FROM valid_orders GROUP BY status"

ORDER_TOTALS_SQL = "WITH " + VALID_ORDER_LINES + """
SELECT (SELECT count(*) FROM order_feed) AS n_rows, count(*) AS n_valid,
       (SELECT count(*) FROM order_feed) - count(*) AS n_rejects,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount
FROM valid_orders
"""

ORDER_REVENUE_SQL = "WITH " + VALID_ORDER_LINES + """
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount, count(*) AS n_lines
FROM valid_orders WHERE status NOT IN ('1003', '1005', '1006')
"""

ORDER_REFUNDS_SQL = "WITH " + VALID_ORDER_LINES + """
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS refund_amount, count(*) AS refund_count
FROM valid_orders WHERE status = '1006'
"""

PROVINCE_REVENUE_SQL = "WITH " + VALID_ORDER_LINES + """
SELECT CASE WHEN regexp_full_match(f16, '[+-]?[0-9]+') THEN TRY_CAST(f16 AS INTEGER) END AS province_id,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount, count(*) AS n_lines
FROM valid_orders WHERE status NOT IN ('1003', '1005', '1006') GROUP BY 1
"""

ORDER_ROUTING_SQL = "WITH " + VALID_ORDER_LINES + """
SELECT seq, order_id, status, amount,
       CASE status WHEN '1003' THEN 'cancelled' WHEN '1006' THEN 'refunded' ELSE 'main' END AS route
FROM valid_orders
"""

ORDERS_SORTED_BY_AMOUNT_SQL = "WITH " + VALID_ORDER_LINES + """
SELECT seq, order_id, amount, row_number() OVER (ORDER BY amount DESC, seq) AS position FROM valid_orders
"""

PAYMENT_RECONCILIATION_SQL = "WITH " + VALID_ORDER_LINES + """,
amounts AS (SELECT order_id, arg_max(amount, seq) AS order_amount FROM valid_orders GROUP BY order_id),
pays AS (SELECT order_id, count(*) AS n_payments, CAST(sum(amount) AS DECIMAL(38,2)) AS paid_total
         FROM order_payments GROUP BY order_id),
ids AS (SELECT order_id FROM valid_orders WHERE status = '1002' UNION SELECT order_id FROM pays)
SELECT ids.order_id, a.order_amount, coalesce(p.n_payments, 0) AS n_payments, p.paid_total,
  CASE WHEN a.order_amount IS NULL THEN 'orphan' WHEN coalesce(p.n_payments, 0) = 0 THEN 'unpaid'
       WHEN p.n_payments > 1 THEN 'duplicate' WHEN p.paid_total <> a.order_amount THEN 'mismatch'
       ELSE 'ok' END AS verdict
FROM ids LEFT JOIN amounts a ON ids.order_id = a.order_id LEFT JOIN pays p ON ids.order_id = p.order_id
"""

ORDER_DEDUP_DELIVERIES_SQL = """
SELECT min(seq) AS seq, arg_min(arrived_at, seq) AS arrived_at, line, count(*) AS copies
FROM order_feed GROUP BY line
"""

ORDER_LINE_FINGERPRINT_SQL = "SELECT seq, line, md5(line) AS line_md5 FROM order_feed"

USERS_SQL = """
SELECT line_id, TRY_CAST(json_extract(line, '$.user_id') AS BIGINT) AS user_id,
       json_extract_string(line, '$.username') AS username,
       TRY_CAST(json_extract(line, '$.age') AS BIGINT) AS age
FROM user_profiles WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""

CITY_MEAN_AGE_SQL = """
SELECT TRY_CAST(json_extract(line, '$.city_id') AS BIGINT) AS city_id,
       CAST(trunc(sum(TRY_CAST(json_extract(line, '$.age') AS BIGINT)) / count(*)) AS BIGINT) AS avg_age,
       count(*) AS n
FROM user_profiles
WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND TRY_CAST(json_extract(line, '$.age') AS BIGINT) IS NOT NULL
GROUP BY 1
"""

SPLIT_JSON_OBJECTS_SQL = """
SELECT msg_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS piece_no, unnest(p) AS piece FROM (
  SELECT msg_id, string_split(replace(payload, '},', '}' || chr(10)), chr(10)) AS p FROM sale_messages)
"""

AREA_TOP_PRODUCTS_SQL = """
WITH per_city AS (
  SELECT c.area, p.product_name, c.city_name, count(*) AS n
  FROM user_visit_action a JOIN product_info p ON a.click_product_id = p.product_id
  JOIN city_info c ON a.city_id = c.city_id WHERE a.click_product_id > -1
  GROUP BY c.area, p.product_name, c.city_name
),
totals AS (
  SELECT area, product_name, sum(n) AS click_count, count(*) AS n_cities FROM per_city GROUP BY area, product_name
),
ordered AS (
  SELECT p.area, p.product_name, p.city_name, p.n, t.click_count, t.n_cities,
         row_number() OVER (PARTITION BY p.area, p.product_name ORDER BY p.n DESC, p.city_name) AS rn
  FROM per_city p JOIN totals t ON p.area IS NOT DISTINCT FROM t.area AND p.product_name = t.product_name
),
remarks AS (
  SELECT area, product_name, click_count, n_cities,
         string_agg(city_name || ' ' || CAST(n * 100 // click_count AS VARCHAR) || '%', ',' ORDER BY rn) AS top2,
         sum(n * 100 // click_count) AS shares
  FROM ordered WHERE rn <= 2 GROUP BY area, product_name, click_count, n_cities
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank FROM remarks
)
SELECT area, product_name, click_count,
       top2 || CASE WHEN n_cities > 2 THEN ',其他 ' || CAST(100 - shares AS VARCHAR) || '%' ELSE '' END AS city_remark,
       rank
FROM ranked WHERE rank <= 3
"""

HOURLY_CLICKS_PER_AREA_SQL = """
SELECT c.area, date_trunc('hour', strptime(a.action_time, '%Y-%m-%d %H:%M:%S')) AS hour,
       count(*) AS clicks, count(DISTINCT a.user_id) AS users
FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
WHERE a.click_product_id > -1 AND try_strptime(a.action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
"""

EXPIRED_UNPAID_ORDERS_SQL = "WITH " + VALID_ORDER_LINES + """,
lines AS (
  SELECT *, strptime(f10, '%Y-%m-%d %H:%M:%S') AS create_time,
         try_strptime(f11, '%Y-%m-%d %H:%M:%S') AS operate_time,
         try_strptime(f12, '%Y-%m-%d %H:%M:%S') AS expire_time FROM valid_orders)
SELECT order_id, l.user_id, l.amount, l.create_time, l.expire_time FROM (
  SELECT order_id, arg_max({'user_id': user_id, 'amount': amount, 'create_time': create_time,
                            'expire_time': expire_time}, seq) AS l
  FROM lines GROUP BY order_id HAVING bool_and(status = '1001'))
WHERE l.expire_time <= (SELECT max(greatest(create_time, operate_time)) FROM lines)
"""

DAILY_CHANNEL_SETTLEMENT_SQL = "WITH " + VALID_ORDER_LINES + """,
known AS (SELECT order_id, bool_or(status = '1006') AS back FROM valid_orders GROUP BY order_id),
paid AS (SELECT DISTINCT ON (order_id) * FROM order_payments ORDER BY order_id, arrived_at, payment_id)
SELECT CAST(paid_at AS DATE) AS pay_date, channel, count(*) AS payments, sum(amount) AS gross,
       coalesce(sum(amount) FILTER (back), 0) AS refunded, coalesce(sum(amount) FILTER (back IS NULL), 0) AS unmatched,
       sum(amount) - coalesce(sum(amount) FILTER (back), 0) AS net
FROM paid LEFT JOIN known USING (order_id) GROUP BY ALL
"""
