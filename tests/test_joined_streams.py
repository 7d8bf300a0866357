"""Streams that Spark keeps state for by itself, and sinks and heartbeats, against their batch forms."""

import datetime as dt

from eventide.operators import fares as FR, rides as R, text as TX
from eventide.plans.rides import unclosed
from eventide.schemas import TABLE_SCHEMAS
from eventide.sources.tables import read_table
from eventide.streaming import jobs
from eventide.streaming.heartbeats import data_only, with_heartbeats
from eventide.streaming.replay import CAUGHT_UP
from tests.conftest import assert_same_rows, data_root
from tests.replay import slice_bounds, stage_in_arrival_order
from tests.test_held_state import FAR, _scratch

DAY = dt.timedelta(days=1)


def _landed(spark, rows, order, folder, beats, slices=4):
    """``rows`` as a stream of micro-batches in ``order``, followed by two heartbeats."""
    stage_in_arrival_order(rows, order, folder, slice_bounds(rows, order, slices))
    for beat in beats:
        spark.createDataFrame(beat, rows.schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _ride(ride_id, is_start, at):
    return (ride_id, is_start, at, at, None, None, None, None, None, -1, -1, at)


def _fare(ride_id, at):
    return (ride_id, -1, -1, at, None, None, 0.0, 0.0, at)


def _rides(spark, folder):
    rides = read_table(spark, f"{data_root()}/sf0.001", "taxi_rides").select(TABLE_SCHEMAS["taxi_rides"].names)
    timed = R.with_event_time(rides)
    beats = [[(*_ride(-1 - i, True, FAR + i * DAY), FAR + i * DAY), (*_ride(-9, False, FAR + i * DAY), FAR + i * DAY)] for i in range(3)]
    return rides, _landed(spark, timed, "event_time", folder, beats).drop("event_time")


def test_rides_join_fares_on_a_stream(spark):
    base = _scratch(spark, "join")
    rides, stream = _rides(spark, f"{base}/rides")
    fares = read_table(spark, f"{data_root()}/sf0.001", "taxi_fares")
    paid = _landed(spark, fares, "start_time", f"{base}/fares", [[_fare(-20 - i, FAR + i * DAY)] for i in range(3)])
    jobs.rides_with_fares_stream(stream, paid, f"{base}/out", f"{base}/state", delay="2 days", trigger=CAUGHT_UP).awaitTermination()
    want = FR.rides_with_fares(rides, fares).toPandas()
    assert len(want) > 0
    assert_same_rows(spark.read.parquet(f"{base}/out").toPandas()[list(want.columns)], want)


def test_unclosed_rides_on_a_stream(spark):
    base = _scratch(spark, "outer-join")
    rides, stream = _rides(spark, f"{base}/rides")
    jobs.unclosed_ride_stream(stream, f"{base}/out", f"{base}/state", trigger=CAUGHT_UP).awaitTermination()
    want = unclosed(rides).toPandas()
    assert len(want) > 0
    assert_same_rows(spark.read.parquet(f"{base}/out").where("ride_id >= 0").toPandas()[list(want.columns)], want)


def test_windows_over_windows_driven_by_heartbeats(spark):
    base = _scratch(spark, "best-hour")
    fares = read_table(spark, f"{data_root()}/sf0.001", "taxi_fares")
    marks = spark.createDataFrame([(FAR,), (FAR + DAY,), (FAR + 2 * DAY,)], "at timestamp")
    # Heartbeats carry no driver and no tip; one micro-batch each, after the data.
    both = with_heartbeats(fares, marks.withColumnRenamed("at", "start_time"), "start_time")
    assert both.where(data_only()).count() == fares.count()
    folder = f"{base}/fares"
    stage_in_arrival_order(both, "start_time", folder, [*slice_bounds(fares, "start_time", 4), FAR, FAR + DAY, FAR + 2 * DAY])
    stream = spark.readStream.schema(both.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    jobs.best_tip_hour_stream(stream, f"{base}/out", f"{base}/state", trigger=CAUGHT_UP).awaitTermination()
    want = FR.best_tip_hour(fares).toPandas()
    assert_same_rows(spark.read.parquet(f"{base}/out").toPandas()[list(want.columns)], want)


def test_windowed_words_on_a_stream(spark):
    base = _scratch(spark, "windowed-words")
    lines = read_table(spark, f"{data_root()}/sf0.001", "text_lines")
    beats = [[tuple({"arrival_time": FAR + i * DAY, "value": "", "file_name": "", "line_id": -1, "line_no": 0}[c]
                    for c in lines.columns)] for i in range(2)]
    stream = _landed(spark, lines, "arrival_time", f"{base}/lines", beats)
    jobs.windowed_word_count_stream(stream, f"{base}/out", f"{base}/state", trigger=CAUGHT_UP).awaitTermination()
    want = TX.windowed_word_counts(lines).toPandas()
    assert_same_rows(spark.read.parquet(f"{base}/out").toPandas()[list(want.columns)], want)
