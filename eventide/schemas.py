"""Schemas of the feed tables and of the records the jobs produce."""

from pyspark.sql import types as T

TAXI_RIDES = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("start_lon", T.FloatType()),
    T.StructField("start_lat", T.FloatType()),
    T.StructField("end_lon", T.FloatType()),
    T.StructField("end_lat", T.FloatType()),
    T.StructField("passenger_cnt", T.ShortType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
])

TAXI_FARES = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("tip", T.FloatType()),
    T.StructField("tolls", T.FloatType()),
    T.StructField("total_fare", T.FloatType()),
    T.StructField("arrival_time", T.TimestampType()),
])

CARD_TRANSACTIONS = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
])

TRANSACTION_FEED = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_time", T.TimestampType()),
])

# click_feed and payment_feed are keyless topics.
KEYLESS_FEED = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_time", T.TimestampType()),
])

SPEND_REPORT = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("log_ts", T.TimestampType()),
    T.StructField("amount", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "taxi_rides": TAXI_RIDES,
    "taxi_fares": TAXI_FARES,
    "card_transactions": CARD_TRANSACTIONS,
    "transaction_feed": TRANSACTION_FEED,
    "click_feed": KEYLESS_FEED,
    "payment_feed": KEYLESS_FEED,
    "spend_report": SPEND_REPORT,
    "text_lines": TEXT_LINES,
}

# Wire schemas of the JSON messages; field names stay as the producers wrote them.
CLICK_MESSAGE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("page", T.StringType()),
])

PAYMENT_MESSAGE = T.StructType([
    T.StructField("createTime", T.StringType()),
    T.StructField("orderId", T.LongType()),
    T.StructField("payAmount", T.DoubleType()),
    T.StructField("payPlatform", T.IntegerType()),
    T.StructField("provinceId", T.IntegerType()),
])
