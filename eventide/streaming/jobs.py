"""The long-lived jobs on Structured Streaming.

Each function takes streaming DataFrames of the feeds (``spark.readStream``
of the topic or of files landing in a folder) and the locations of its sink
and checkpoint, and returns the started ``StreamingQuery``. Results are
written to replay-safe sinks: the file sink commits each micro-batch once,
and a keyed upsert replayed after a failure writes the same rows again, so a
restart from the checkpoint counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import clicks as C
from eventide.operators import payments as P
from eventide.operators import text as TX
from eventide.operators.extend import keyed_process
from eventide.operators.fares import best_tip_hour
from eventide.operators.lateness import minute_watermarks, not_late, with_arrival_watermark
from eventide.operators.rides import rides_by_phase
from eventide.operators.spend import spend_by_floored_hour
from eventide.sinks.upsert import foreach_batch_upsert, read_current, write_batch
from eventide.sources import feeds
from eventide.streaming.heartbeats import MARK, count_data
from eventide.streaming.holds import HELD_SCHEMA, AccountHolds
from eventide.streaming.processors import (FRAUD_ALERT_SCHEMA, HOURLY_TIPS_SCHEMA,
                                           LONG_RIDE_SCHEMA, PAIR_OR_LEFT_SCHEMA, PAIR_SCHEMA,
                                           RUNNING_COUNT_SCHEMA,
                                           FraudInTimeOrder, LongRideAlerts, PairOnce, PairOrExpire,
                                           RunningCount,
                                           WindowSumTimers)


def _start(df: DataFrame, mode: str, checkpoint: str, trigger: dict | None,
           sink=None, path: str | None = None, fmt: str = "parquet",
           settings: dict[str, str] | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    # A query keeps the settings it was started with, so they can be put back at once.
    conf = df.sparkSession.conf
    before = {name: conf.get(name) for name in settings or {}}
    for name, value in (settings or {}).items():
        conf.set(name, value)
    try:
        if sink is not None:
            return writer.foreachBatch(sink).start()
        return writer.format(fmt).start(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)


#: For jobs that set a second watermark: the larger one counts, in every operator.
LARGER_WATERMARK = {"spark.sql.streaming.multipleWatermarkPolicy": "max",
                    "spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def _once_per_window(rows: DataFrame, clock: str, size: str, delay: str) -> DataFrame:
    """Drop redeliveries, and rows whose window has closed, but no late row of an open window.

    Replaces ``clock`` by ``closes``, the end of the row's window. De-duplication forgets and
    drops rows by the column that carries the watermark: carried by ``clock`` it would drop
    every row behind the watermark. So ``closes`` carries it from here on. Its own watermark
    trails that of ``clock`` by design; start the job with ``LARGER_WATERMARK``.
    """
    timed = rows.withWatermark(clock, delay).withColumn("closes", F.window(clock, size)["end"] + F.expr("INTERVAL 0 SECONDS"))
    return (timed.drop(clock).withWatermark("closes", f"{size} {delay}")
            .dropDuplicates([*feeds.POSITION, "closes"]))


def spend_report_stream(feed: DataFrame, report_path: str, checkpoint: str,
                        size: str = "1 hour", delay: str = "5 seconds",
                        trigger: dict | None = None) -> StreamingQuery:
    """Hourly spend per account, upserted into the keyed report by (account_id, log_ts).

    Messages whose window has closed when they arrive are dropped by the
    watermark; open windows are rewritten as they change (update mode).
    """
    tx = _once_per_window(feeds.decode_transactions(feed).where("ok"), "transaction_time", size, delay)
    hourly = (tx.groupBy("account_id", "closes").agg(F.sum("amount").alias("amount"))
              .select("account_id", (F.col("closes") - F.expr(f"INTERVAL {size}")).alias("log_ts"), "amount"))
    return _start(hourly, "update", checkpoint, trigger, sink=foreach_batch_upsert(report_path),
                  settings=LARGER_WATERMARK)


def spend_report_by_minute_stream(feed: DataFrame, base: str, checkpoint: str, delay_ms: int = 5_000,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Hourly spend per account under a watermark that moves with every arrival minute.

    Spark's own watermark moves once per micro-batch, so results depend on how the feed is cut.
    Here each minute's watermark is worked out inside the micro-batch, going on from the latest time
    that earlier ones have seen. Any cut between minutes, a stop and restart too, gives the
    same report. ``current_spend`` reads it from ``base``; undecodable messages go to ``base/bad``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = feeds.distinct_messages(feeds.by_position(feeds.decode_transactions(batch, keep=["msg_value"]))).persist()
        write_batch(decoded.where("NOT ok").select(*feeds.POSITION, "msg_time", "msg_value"), f"{base}/bad")
        seen = None
        if batch_id > 0:
            earlier = read_current(spark, f"{base}/progress", ["batch_id"]).where(F.col("batch_id") < batch_id)
            seen = earlier.agg(F.max("latest")).first()[0]
        marks = minute_watermarks(decoded, "transaction_time", "msg_time", delay_ms).withColumn(
            "watermark", F.greatest("watermark", F.lit(seen).cast("timestamp") - F.expr(f"INTERVAL {delay_ms / 1000} SECONDS")))
        marked = with_arrival_watermark(decoded.where("ok"), "transaction_time", "msg_time", marks=marks)
        counted = marked.where(not_late(F.date_trunc("hour", "transaction_time") + F.expr("INTERVAL 1 HOUR")))
        write_batch(spend_by_floored_hour(counted).withColumn("batch_id", F.lit(batch_id)), f"{base}/spend")
        write_batch(decoded.agg(F.max("transaction_time").alias("latest")).withColumn("batch_id", F.lit(batch_id)),
                    f"{base}/progress")
        decoded.unpersist()

    return _start(feed, "append", checkpoint, trigger, sink=write)


def current_spend(spark: SparkSession, base: str) -> DataFrame:
    """The report of ``spend_report_by_minute_stream`` as it stands: ``account_id, log_ts, amount``."""
    parts = read_current(spark, f"{base}/spend", ["batch_id", "account_id", "log_ts"])
    return parts.groupBy("account_id", "log_ts").agg(F.sum("amount").alias("amount"))


def click_count_stream(feed: DataFrame, topic_path: str, checkpoint: str,
                       size: str = "15 seconds", delay: str = "200 milliseconds",
                       trigger: dict | None = None) -> StreamingQuery:
    """Clicks per page per window, one statistics message per closed window (append).

    ``feed`` may carry heartbeat rows (column ``is_heartbeat`` true, the
    announced time in ``msg_time``, a position of their own): they move the
    watermark so that the last windows close, and never reach the topic.
    """
    src = feed if MARK in feed.columns else feed.withColumn(MARK, F.lit(False))
    clicks = (feeds.decode_clicks(src, keep=[MARK]).where(F.col("ok") | F.col(MARK))
              .select(*feeds.POSITION, MARK, "page",
                      F.when(F.col(MARK), F.col("msg_time")).otherwise(F.col("click_time")).alias("click_time")))
    counts = (_once_per_window(clicks, "click_time", size, delay).groupBy("closes", "page")
              .agg(count_data("count"))
              .where(F.col("count") > 0)
              .select((F.col("closes") - F.expr(f"INTERVAL {size}")).alias("window_start"),
                      F.col("closes").alias("window_end"), "page", "count"))
    messages = counts.select("window_start", "window_end", "page", "count",
                             C.statistics_message().alias("msg_value"))
    return _start(messages, "append", checkpoint, trigger, path=topic_path, settings=LARGER_WATERMARK)


def payment_province_stream(feed: DataFrame, index_path: str, checkpoint: str,
                            delay: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Running payment total per province, one upserted document per province (n/a for null)."""
    payments = (feeds.decode_payments(feed).where("ok")
                .withWatermark("msg_time", delay)
                .dropDuplicatesWithinWatermark(feeds.POSITION))
    docs = P.province_documents(payments)
    return _start(docs, "update", checkpoint, trigger, sink=foreach_batch_upsert(index_path))


def fraud_alert_stream(tx: DataFrame, alerts_path: str, checkpoint: str, small: float = 1.0,
                       large: float = 500.0, within_ms: int = 60_000, delay: str = "10 minutes",
                       trigger: dict | None = None) -> StreamingQuery:
    """Append fraud alerts to a table, the same whatever order transactions arrive in.

    An alert comes out once the watermark has passed it, ``delay`` behind the latest transaction.
    A transaction that arrives later than that is left out.
    """
    alerts = keyed_process(tx.withWatermark("ts", delay), ["account_id"], FraudInTimeOrder(small, large, within_ms),
                           FRAUD_ALERT_SCHEMA, time_mode="EventTime")
    return _start(alerts, "append", checkpoint, trigger, path=alerts_path)


def fraud_hold_stream(tx: DataFrame, held_path: str, checkpoint: str, orders: DataFrame | None = None,
                      holds: DataFrame | None = None, rule: AccountHolds | None = None, delay: str = "10 minutes",
                      trigger: dict | None = None) -> StreamingQuery:
    """Append the transactions of accounts on hold after a fraud alert to a table.

    ``orders`` (``account_id, ts, until``) is a second stream, by which staff hold an account until
    ``until`` or, with a null there, release it. ``holds`` are those in force when the job first starts.
    """
    rows = tx.select("account_id", "ts", "tx_id", "amount", F.lit(None).cast("timestamp").alias("until"),
                     F.lit(False).alias("is_order"))
    if orders is not None:
        rows = rows.unionByName(orders.select("account_id", "ts", "until", F.lit(True).alias("is_order")), allowMissingColumns=True)
    held = keyed_process(rows.withWatermark("ts", delay), ["account_id"], rule or AccountHolds(), HELD_SCHEMA,
                         time_mode="EventTime", initial=holds)
    return _start(held, "append", checkpoint, trigger, path=held_path)


def long_ride_alert_stream(rides: DataFrame, alerts_path: str, checkpoint: str,
                           timeout_ms: int = 7_200_000, cancel_on_any_end: bool = False,
                           delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Append an alert for every START that sees no closing END before start + timeout."""
    timed = rides.withColumn("event_time", F.when(F.col("is_start"), F.col("start_time"))
                             .otherwise(F.col("end_time")))
    alerts = keyed_process(timed.withWatermark("event_time", delay), ["ride_id"],
                           LongRideAlerts(timeout_ms, cancel_on_any_end), LONG_RIDE_SCHEMA,
                           time_mode="EventTime")
    return _start(alerts, "append", checkpoint, trigger, path=alerts_path)


def unclosed_ride_stream(rides: DataFrame, out_path: str, checkpoint: str, timeout: str = "2 hours",
                         delay: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Append every ride whose START has no END within ``timeout``, by Spark's own outer join.

    A START comes out alone once no END that closes it can arrive any more. Events may be up to
    ``delay`` late.
    """
    starts = (rides_by_phase(rides, True).withWatermark("start_time", delay)
              .dropDuplicatesWithinWatermark(["ride_id"])
              .select("ride_id", "start_time", "taxi_id", "driver_id", "start_lon", "start_lat"))
    ends = (rides_by_phase(rides, False).select(F.col("ride_id").alias("closed_id"), F.col("end_time").alias("closed_at"))
            .withWatermark("closed_at", delay))
    closes = (F.col("ride_id") == F.col("closed_id")) & F.col("closed_at").between(
        F.col("start_time"), F.col("start_time") + F.expr(f"INTERVAL {timeout}"))
    alone = starts.join(ends, closes, "left_outer").where("closed_id IS NULL").drop("closed_id", "closed_at")
    return _start(alone, "append", checkpoint, trigger, path=out_path)


def rides_with_fares_stream(rides: DataFrame, fares: DataFrame, out_path: str, checkpoint: str,
                            apart: str = "1 hour", delay: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Append every START with every fare of its ride, by Spark's own stream-stream join.

    A fare names the pickup time of its ride. The two may differ by ``apart``, so a row leaves the
    state once both streams have gone further than that.
    """
    starts = (rides_by_phase(rides, True).select("ride_id", "taxi_id", "driver_id", "start_time", "passenger_cnt")
              .withWatermark("start_time", delay))
    paid = (fares.select(F.col("ride_id").alias("paid_id"), F.col("start_time").alias("paid_start"),
                         "payment_type", "tip", "tolls", "total_fare").withWatermark("paid_start", delay))
    near = F.expr(f"INTERVAL {apart}")
    same = (F.col("ride_id") == F.col("paid_id")) & F.col("paid_start").between(F.col("start_time") - near, F.col("start_time") + near)
    return _start(starts.join(paid, same).drop("paid_id", "paid_start"), "append", checkpoint, trigger, path=out_path)


def rides_and_fares_stream(rides: DataFrame, fares: DataFrame, pairs_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Pair each ride's START with its fare, one slot per side, kept in per-ride state."""
    left = rides.where("is_start").select(
        "ride_id", F.lit(0).alias("side"), "arrival_time", "taxi_id", "driver_id", "start_time",
        F.lit(None).cast("string").alias("payment_type"), F.lit(None).cast("float").alias("tip"),
        F.lit(None).cast("float").alias("tolls"), F.lit(None).cast("float").alias("total_fare"))
    right = fares.select(
        "ride_id", F.lit(1).alias("side"), "arrival_time", F.lit(None).cast("long").alias("taxi_id"),
        F.lit(None).cast("long").alias("driver_id"), F.lit(None).cast("timestamp").alias("start_time"),
        "payment_type", "tip", "tolls", "total_fare")
    pairs = keyed_process(left.unionByName(right), ["ride_id"], PairOnce(), PAIR_SCHEMA)
    return _start(pairs, "append", checkpoint, trigger, path=pairs_path)


def ride_fare_expiry_stream(rides: DataFrame, fares: DataFrame, out_path: str, checkpoint: str,
                            wait_ms: int = 7_200_000, delay: str = "0 seconds",
                            trigger: dict | None = None) -> StreamingQuery:
    """Pair each ride's START with its fare, or set aside what waits longer than ``wait_ms``.

    Both kinds go to one table in two partitions, ``outcome`` being ``paired`` or ``unpaired``, so
    that each micro-batch is committed once for both. ``delay`` is how far arrival times may go back.
    """
    sides = [part.select("ride_id", F.lit(side).cast("long").alias("side"), "arrival_time",
                         F.xxhash64(*part.columns).alias("row_id"))
             for side, part in enumerate((rides.where("is_start"), fares))]
    found = keyed_process(sides[0].unionByName(sides[1]).withWatermark("arrival_time", delay), ["ride_id"],
                          PairOrExpire(wait_ms), PAIR_OR_LEFT_SCHEMA, time_mode="EventTime")
    writer = found.writeStream.outputMode("append").option("checkpointLocation", checkpoint).partitionBy("outcome")
    return (writer.trigger(**trigger) if trigger else writer).format("parquet").start(out_path)


def hourly_tips_stream(fares: DataFrame, out_path: str, checkpoint: str, size: str = "1 hour",
                       delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """The top driver of every hour, written once when the hour closes.

    The per-driver window sums run in append mode, so all drivers of an hour
    leave the state store together, in the micro-batch where the watermark
    passes the hour's end. Picking the best of them is then a plain
    aggregation of that micro-batch (ties to the lowest driver id), upserted
    by window end: no second stateful operator is needed.
    """
    # Null tips are dropped after the aggregation, not before: a filter there
    # could be pushed below the watermark and hide rows (or heartbeats) from it.
    timed = fares.withWatermark("start_time", delay)
    hourly = (timed.groupBy(F.window("start_time", size).alias("w"), "driver_id")
              .agg(F.sum(F.col("tip").cast("double")).alias("tips"),
                   F.count("tip").alias("tipped"))
              .select(F.col("w.end").alias("window_end"), "driver_id", "tips", "tipped"))

    def write(batch: DataFrame, batch_id: int) -> None:
        from eventide.operators.fares import top_driver_per_window
        from eventide.sinks.upsert import write_batch
        counted = batch.where(F.col("tipped") > 0).drop("tipped")
        write_batch(top_driver_per_window(counted), out_path)

    return _start(hourly, "append", checkpoint, trigger, sink=write)


def best_tip_hour_stream(fares: DataFrame, out_path: str, checkpoint: str, span: str = "3 hours",
                         delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Append the best driver's hour of every ``span``: windows over the results of windows."""
    return _start(best_tip_hour(fares.withWatermark("start_time", delay), span), "append", checkpoint, trigger, path=out_path)


def word_count_stream(lines: DataFrame, counts_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running count per word, upserted by word after every micro-batch."""
    counts = TX.word_counts(lines)
    return _start(counts, "update", checkpoint, trigger, sink=foreach_batch_upsert(counts_path))


def windowed_word_count_stream(lines: DataFrame, out_path: str, checkpoint: str,
                               size: str = "5 seconds", clock: str = "arrival_time",
                               trigger: dict | None = None) -> StreamingQuery:
    """Word counts per window of the arrival clock, appended when each window closes."""
    timed = lines.withWatermark(clock, "0 seconds")
    counts = TX.windowed_word_counts(timed, size, clock)
    return _start(counts, "append", checkpoint, trigger, path=out_path)


def timer_window_sum_stream(fares: DataFrame, out_path: str, checkpoint: str,
                            size_ms: int = 3_600_000, delay: str = "0 seconds",
                            trigger: dict | None = None) -> StreamingQuery:
    """Hourly tips per driver from map state and one timer per window (append).

    Stricter than ``hourly_tips_stream``: a fare at or behind the watermark is
    dropped even if its hour is still open.
    """
    timed = fares.select("driver_id", "start_time", "tip").withWatermark("start_time", delay)
    sums = keyed_process(timed, ["driver_id"], WindowSumTimers(size_ms), HOURLY_TIPS_SCHEMA,
                         time_mode="EventTime")
    return _start(sums, "append", checkpoint, trigger, path=out_path)


def word_running_count_stream(lines: DataFrame, out_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Every intermediate word count, one row per occurrence, as lines stream in."""
    occurrences = TX.tokenize_lines(lines)
    counts = keyed_process(occurrences, ["word"], RunningCount(), RUNNING_COUNT_SCHEMA)
    return _start(counts, "append", checkpoint, trigger, path=out_path)
