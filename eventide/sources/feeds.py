"""Decoders for topic-shaped feeds: CSV transactions, JSON clicks and payments.

A feed row is a message with its position (topic_partition, msg_offset). The
broker may deliver a message twice; both copies share the position, so
``distinct_messages`` keeps one per position before anything is counted.
Decoders never throw: each returns every message with an ``ok`` flag, and the
jobs set the messages that are not ok aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.timefmt import CLICK_TIME_PATTERN, PLAIN_TIME_PATTERN
from eventide.schemas import CLICK_MESSAGE, PAYMENT_MESSAGE

POSITION = ["topic_partition", "msg_offset"]

# account_id, amount, yyyy-MM-dd HH:mm:ss — three fields, white space around each ignored.
TRANSACTION_CSV = r"^\s*(-?\d+)\s*,\s*(-?\d+)\s*,\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*$"


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset); redeliveries are exact copies."""
    return feed.dropDuplicates(POSITION)


def by_position(feed: DataFrame) -> DataFrame:
    """Hash-partition messages by position: the one shuffle that de-duplication needs.

    Every later use of the decoded feed (rows, per-minute watermarks,
    quarantine) shares this exchange instead of re-reading and re-shuffling
    the feed.
    """
    return feed.repartition(*POSITION)


def transaction_fields(value: Column) -> tuple[Column, Column, Column]:
    """(account_id, amount, transaction_time) of a CSV message, null when undecodable.

    One anchored regular expression checks the shape; the fields then come
    from a plain split, so each message is scanned by the regex engine once.
    """
    matched = F.coalesce(value.rlike(TRANSACTION_CSV), F.lit(False))
    parts = F.split(value, ",")

    def field(i: int) -> Column:
        # The same white space the pattern's \s allows around a field.
        return F.btrim(parts[i], F.lit(" \t\n\u000b\f\r"))

    account = field(0).try_cast("long")
    amount = field(1).try_cast("long")
    ts = F.try_to_timestamp(field(2), F.lit(PLAIN_TIME_PATTERN))
    ok = matched & account.isNotNull() & amount.isNotNull() & ts.isNotNull()
    return (F.when(ok, account), F.when(ok, amount), F.when(ok, ts))


def transaction_ok(value: Column) -> Column:
    account, amount, ts = transaction_fields(value)
    return account.isNotNull() & amount.isNotNull() & ts.isNotNull()


def decode_transactions(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """CSV transaction messages to typed rows plus ``ok``, and the columns to ``keep``.

    Works on streams too.
    """
    account, amount, ts = transaction_fields(F.col("msg_value"))
    return feed.select(
        "topic_partition", "msg_offset",
        account.alias("account_id"), amount.alias("amount"),
        ts.alias("transaction_time"),
        (account.isNotNull() & amount.isNotNull() & ts.isNotNull()).alias("ok"),
        "msg_time", *keep,
    )


def valid_transactions(feed: DataFrame) -> DataFrame:
    """Decoded transactions of distinct, decodable messages."""
    # Decode once, shuffle the narrow decoded rows, and filter only after the
    # de-duplication (a filter there is not pushed below the shuffle), so every
    # use of the result shares one exchange.
    return (distinct_messages(by_position(decode_transactions(feed))).where("ok")
            .select("topic_partition", "msg_offset", "account_id", "amount",
                    "transaction_time", "msg_time"))


def with_object(feed: DataFrame) -> DataFrame:
    """Add ``_object``: the message as a JSON object, null for anything but one valid object.

    Single-quoted names and text after the closing brace are not valid JSON; a repeated name is,
    and its last value counts. The parser stops at the end of the first value, so the text is
    parsed as the only element of a list; text that closes the list early must also parse as
    the member of an object, which it would break.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value = F.col("msg_value")
    # A column of its own, so that the fields share one parse.
    listed = feed.withColumn("_listed", F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))))
    member = F.try_parse_json(F.concat(F.lit('{"m":'), value, F.lit("}")))
    alone = (value.rlike(r"^\s*\{") & F.try_variant_get("_listed", "$[1]", "variant").isNull()
             & F.when(value.rlike(r"\}\s*\]"), member.isNotNull()).otherwise(True))
    return listed.withColumn("_object", F.when(alone, F.try_variant_get("_listed", "$[0]", "variant"))).drop("_listed")


def object_fields(schema: T.StructType) -> dict[str, Column]:
    """The fields of ``_object`` by name; a missing, null or mistyped one is null."""
    def field(name: str, kind: T.DataType) -> Column:
        path = f"$.{name}"
        found = F.schema_of_variant(F.try_variant_get("_object", path, "variant"))
        value = F.try_variant_get("_object", path, kind.simpleString())
        if isinstance(kind, T.StringType):
            return F.when(found == "STRING", value)
        right = found.rlike("^(BIGINT|DECIMAL|DOUBLE)")
        if isinstance(kind, T.IntegralType):
            # The conversion would cut off a fraction.
            right = right & (value == F.try_variant_get("_object", path, "double"))
        return F.when(right, value)

    return {f.name: field(f.name, f.dataType) for f in schema.fields}


def decode_clicks(feed: DataFrame, time_pattern: str = CLICK_TIME_PATTERN,
                  keep: Sequence[str] = ()) -> DataFrame:
    """JSON click messages to (click_time, page) plus ``ok``.

    The default pattern is a 12-hour clock without a marker, so hour 12 reads
    as 0. The page is kept exactly as sent.
    """
    parsed = object_fields(CLICK_MESSAGE)
    click_time = F.try_to_timestamp(parsed["timestamp"], F.lit(time_pattern))
    read = with_object(feed).select(*POSITION, click_time.alias("_time"), parsed["page"].alias("_page"), "msg_time", *keep)
    ok = F.col("_time").isNotNull() & F.col("_page").isNotNull()
    return read.select(*POSITION, F.when(ok, F.col("_time")).alias("click_time"), F.when(ok, F.col("_page")).alias("page"),
                       ok.alias("ok"), "msg_time", *keep)


def valid_clicks(feed: DataFrame, time_pattern: str = CLICK_TIME_PATTERN) -> DataFrame:
    return (distinct_messages(by_position(decode_clicks(feed, time_pattern))).where("ok")
            .select("topic_partition", "msg_offset", "click_time", "page", "msg_time"))


def decode_payments(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """JSON payment messages to typed rows; ``ok`` is false only for non-objects."""
    parsed = object_fields(PAYMENT_MESSAGE)
    return with_object(feed).select(
        *POSITION,
        parsed["createTime"].alias("create_time"),
        parsed["orderId"].alias("order_id"),
        parsed["payAmount"].alias("pay_amount"),
        parsed["payPlatform"].alias("pay_platform"),
        parsed["provinceId"].alias("province_id"),
        F.col("_object").isNotNull().alias("ok"),
        "msg_time", *keep,
    )


def valid_payments(feed: DataFrame) -> DataFrame:
    return distinct_messages(by_position(decode_payments(feed))).where("ok").drop("ok")
