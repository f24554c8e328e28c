"""Parsing the order change log: one comma-separated line of 20 fields per change.

Lines are split on commas with no quoting; trailing empty fields are ignored.
A line is valid when exactly 20 fields remain, the order id (field 0) and user
id (field 5) are integers, the amount (field 3) is a decimal, the status
(field 4) is one of 1001..1006 and the create time (field 10) is a
``yyyy-MM-dd HH:mm:ss`` UTC time. Every check is a built-in expression, so a
feed of any size parses in one narrow, code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions.columns import with_column_once
from larkspur.functions.text import split_keep_inner

# Names of the 20 fields of an order line, in field order.
ORDER_FIELDS = (
    "id", "consignee", "consignee_phone", "amount", "status", "user_id", "address", "comment",
    "trade_no", "description", "create_time", "operate_time", "expire_time", "unused_13",
    "unused_14", "image_url", "province_id", "discount", "original_amount", "freight",
)

# Order status codes: created, paid, cancelled, shipped, completed, refunded.
STATUS_CREATED, STATUS_PAID, STATUS_CANCELLED = "1001", "1002", "1003"
STATUS_SHIPPED, STATUS_COMPLETED, STATUS_REFUNDED = "1004", "1005", "1006"
STATUSES = (STATUS_CREATED, STATUS_PAID, STATUS_CANCELLED, STATUS_SHIPPED, STATUS_COMPLETED,
            STATUS_REFUNDED)
# Statuses left out of the revenue total.
NON_REVENUE_STATUSES = (STATUS_CANCELLED, STATUS_COMPLETED, STATUS_REFUNDED)

MONEY = "decimal(16,2)"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_utc_time(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC, whatever the session zone; null if unparseable."""
    return F.try_to_timestamp(F.concat(col, F.lit(" +0000")), F.lit(TIME_FORMAT + " Z"))


def parse_integer(col: Column, sql_type: str = "bigint") -> Column:
    return F.when(col.rlike(_INTEGER), col.try_cast(sql_type))


def parse_decimal(col: Column, sql_type: str = MONEY) -> Column:
    return F.when(col.rlike(_DECIMAL), col.try_cast(sql_type))


def parse_order_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed order fields and ``reject_reason`` (null for valid lines) to a feed.

    Other columns of ``feed`` are kept. Typed columns: order_id, consignee,
    consignee_phone, amount, status, user_id, address, comment, trade_no,
    description, create_time, operate_time, expire_time, image_url,
    province_id, discount, original_amount, freight. Optional fields are null
    when empty or unparseable.
    """
    tmp = "_order_fields"
    df = with_column_once(feed, split_keep_inner(F.col(line_col), ","), tmp)

    def f(i: int) -> Column:
        return F.get(F.col(tmp), i)

    order_id = parse_integer(f(0))
    user_id = parse_integer(f(5))
    amount = parse_decimal(f(3))
    create_time = parse_utc_time(f(10))
    n = F.size(F.col(tmp))
    reason = (F.when(F.col(line_col).isNull() | (n != 20), F.lit("field_count"))
              .when(order_id.isNull(), F.lit("order_id"))
              .when(user_id.isNull(), F.lit("user_id"))
              .when(amount.isNull(), F.lit("amount"))
              .when(~f(4).isin(*STATUSES), F.lit("status"))
              .when(create_time.isNull(), F.lit("create_time")))
    typed = {
        "order_id": order_id,
        "consignee": f(1),
        "consignee_phone": f(2),
        "amount": amount,
        "status": f(4),
        "user_id": user_id,
        "address": f(6),
        "comment": f(7),
        "trade_no": f(8),
        "description": f(9),
        "create_time": create_time,
        "operate_time": parse_utc_time(f(11)),
        "expire_time": parse_utc_time(f(12)),
        "image_url": f(15),
        "province_id": parse_integer(f(16), "int"),
        "discount": parse_decimal(f(17)),
        "original_amount": parse_decimal(f(18)),
        "freight": parse_decimal(f(19)),
        "reject_reason": reason,
    }
    return df.withColumns(typed).drop(tmp)


def valid_order_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the valid lines of a feed, with typed fields."""
    return parse_order_lines(feed, line_col).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def order_line_columns(parsed: DataFrame, *extra: str) -> DataFrame:
    """The typed order line in field order (without the two unused fields)."""
    cols = ["order_id", "consignee", "consignee_phone", "amount", "status", "user_id", "address",
            "comment", "trade_no", "description", "create_time", "operate_time", "expire_time",
            "image_url", "province_id", "discount", "original_amount", "freight"]
    return parsed.select(*extra, *cols)
