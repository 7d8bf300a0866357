"""Payment feed queries: decoding, province names, totals, shares and per-minute counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import payments as P
from eventide.plans.sql_parts import PROVINCE_NAME, VALID_PAYMENTS, json_object_test
from eventide.plans.quarantine import bad_messages
from eventide.session import new_scratch_folder
from eventide.sinks.documents import index_documents, read_index
from eventide.sources import feeds
from eventide.sources.tables import read_table


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "payment_feed")


def _payments(spark: SparkSession, tables: str) -> DataFrame:
    return feeds.valid_payments(_feed(spark, tables))


def payment_json_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct message as a typed payment row; ``ok`` false for non-objects."""
    return feeds.distinct_messages(feeds.decode_payments(_feed(spark, tables)).drop("msg_time"))


PAYMENT_JSON_DECODE_SQL = f"""
SELECT topic_partition, msg_offset,
       try(json_extract_string(j, '$.createTime')) AS create_time,
       try_cast(try(json_extract(j, '$.orderId')) AS BIGINT) AS order_id,
       try_cast(try(json_extract(j, '$.payAmount')) AS DOUBLE) AS pay_amount,
       try_cast(try(json_extract(j, '$.payPlatform')) AS INTEGER) AS pay_platform,
       try_cast(try(json_extract(j, '$.provinceId')) AS INTEGER) AS province_id,
       ok
FROM (SELECT *, CASE WHEN ok THEN msg_value END AS j FROM (
        SELECT *, {json_object_test('msg_value')} AS ok
        FROM (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM payment_feed)))
"""


def province_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Each decoded payment with its province name (null for unknown ids)."""
    return P.with_province(_payments(spark, tables)).select(
        "topic_partition", "msg_offset", "order_id", "province_id", "province")


PROVINCE_LOOKUP_SQL = f"""
SELECT topic_partition, msg_offset, order_id, province_id, {PROVINCE_NAME} AS province
FROM ({VALID_PAYMENTS})
"""


def payment_order_index(spark: SparkSession, tables: str, out: str | None = None,
                        bad_out: str | None = None) -> DataFrame:
    """Every payment order as a document, upserted by order id into an index and read back.

    The index lies at ``out``, by default in a new place under the shared checkpoint folder.
    Undecodable messages are set aside at ``bad_out``.
    """
    if bad_out:
        bad_messages(_feed(spark, tables), "payment").write.parquet(bad_out)
    docs = P.order_documents(_payments(spark, tables))
    out = out or new_scratch_folder(spark, "orders")
    index_documents(docs, out)
    return read_index(spark, out, docs.schema)


PAYMENT_ORDER_INDEX_SQL = f"""
SELECT coalesce(CAST(order_id AS VARCHAR), 'n/a') AS doc_id, create_time, pay_amount, pay_platform, {PROVINCE_NAME} AS province
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY msg_time DESC, topic_partition DESC, msg_offset DESC) AS n
      FROM ({VALID_PAYMENTS})) WHERE n = 1
"""


def payment_province_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One document per province value with its running payment total.

    With ``out`` the documents are upserted by id into a Parquet-backed index.
    """
    docs = P.province_documents(_payments(spark, tables))
    if out:
        from eventide.sinks.upsert import upsert_table
        return upsert_table(docs, out, ["doc_id"])
    return docs


PAYMENT_PROVINCE_JOB_SQL = f"""
SELECT coalesce({PROVINCE_NAME}, 'n/a') AS doc_id, {PROVINCE_NAME} AS province,
       sum(pay_amount) AS pay_amount
FROM ({VALID_PAYMENTS}) GROUP BY 1, 2
"""

_TOTALS = f"""
  SELECT {PROVINCE_NAME} AS province, sum(pay_amount) AS pay_amount FROM ({VALID_PAYMENTS})
  WHERE {PROVINCE_NAME} IS NOT NULL AND pay_amount IS NOT NULL GROUP BY 1
"""


def top_provinces(spark: SparkSession, tables: str, k: int = 7) -> DataFrame:
    """The k provinces with the largest payment totals, ranked."""
    return P.top_provinces(_payments(spark, tables), k)


TOP_PROVINCES_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY pay_amount DESC, province) AS INTEGER) AS rank,
                      province, pay_amount FROM ({_TOTALS}))
WHERE rank <= 7
"""


def province_share(spark: SparkSession, tables: str, k: int = 7) -> DataFrame:
    """Each top province's share of the total over the top provinces."""
    return P.province_share(_payments(spark, tables), k)


PROVINCE_SHARE_SQL = f"""
SELECT province, pay_amount, pay_amount / sum(pay_amount) OVER () AS share FROM ({TOP_PROVINCES_SQL})
"""


def payments_per_minute_by_platform(spark: SparkSession, tables: str) -> DataFrame:
    """Payments counted and summed per platform per minute of creation time."""
    return P.payments_per_minute_by_platform(_payments(spark, tables))


PAYMENTS_PER_MINUTE_BY_PLATFORM_SQL = f"""
SELECT date_trunc('minute', t) AS window_start, date_trunc('minute', t) + INTERVAL 1 MINUTE AS window_end,
       pay_platform, count(*) AS payments, sum(pay_amount) AS pay_amount
FROM (SELECT *, try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS t FROM ({VALID_PAYMENTS}))
WHERE t IS NOT NULL AND pay_platform IS NOT NULL GROUP BY 1, 2, 3
"""


def inline_rows_table(spark: SparkSession, tables: str) -> DataFrame:
    """Province names built from literal rows in code, joined to the payment totals by id.

    Shows the inline-table source on real input: the literal dimension is
    seven rows, so the join broadcasts it; the totals grow with the feed.
    """
    dim = P.province_table(spark)
    totals = (_payments(spark, tables).groupBy("province_id")
              .agg(F.count(F.lit(1)).alias("payments"), F.sum("pay_amount").alias("pay_amount")))
    return totals.join(F.broadcast(dim), "province_id", "left").select(
        "province_id", "province", "payments", "pay_amount")


INLINE_ROWS_TABLE_SQL = f"""
SELECT province_id, {PROVINCE_NAME} AS province, count(*) AS payments, sum(pay_amount) AS pay_amount
FROM ({VALID_PAYMENTS}) GROUP BY province_id
"""
