"""DuckDB SQL fragments shared by the check SQL of the queries."""


def nan(expr: str) -> str:
    """NaN test that does not rely on column statistics (which may omit NaN)."""
    return f"(CAST({expr} AS VARCHAR) = 'nan')"


def box(prefix: str = "") -> str:
    """The city box rule over one position, floats widened to double."""
    lon, lat = f"CAST({prefix}lon AS DOUBLE)", f"CAST({prefix}lat AS DOUBLE)"
    return (f"({lon} IS NOT NULL AND {lat} IS NOT NULL AND NOT {nan(lon)} AND NOT {nan(lat)} "
            f"AND {lon} BETWEEN -74.05e0 AND -73.7e0 AND {lat} BETWEEN 40.5e0 AND 41.0e0)")


RIDE_BOX = f"({box('start_')} AND {box('end_')})"


def cell(prefix: str) -> str:
    return (f"CAST(floor((74.05e0 - abs(CAST({prefix}lon AS DOUBLE))) / 0.0014e0) "
            f"+ 250 * floor((41.0e0 - CAST({prefix}lat AS DOUBLE)) / 0.00125e0) AS INTEGER)")


def minutes(start: str = "start_time", end: str = "end_time") -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 60000000.0) AS BIGINT)"


def json_object_test(expr: str) -> str:
    """True when the text is a JSON object; never raises on malformed text."""
    return f"coalesce(CASE WHEN json_valid({expr}) THEN json_type({expr}) = 'OBJECT' END, false)"


def ts(expr: str) -> str:
    """A UTC instant as a plain timestamp."""
    return f"CAST(timezone('UTC', {expr}) AS TIMESTAMP)"


# Transaction CSV: three fields, white space around each ignored.
TX_RE = r"^\s*(-?\d+)\s*,\s*(-?\d+)\s*,\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*$"

DECODED_TRANSACTIONS = f"""
  SELECT topic_partition, msg_offset, msg_time,
         try_cast(regexp_extract(msg_value, '{TX_RE}', 1) AS BIGINT) AS a,
         try_cast(regexp_extract(msg_value, '{TX_RE}', 2) AS BIGINT) AS m,
         try_strptime(regexp_extract(msg_value, '{TX_RE}', 3), '%Y-%m-%d %H:%M:%S') AS t,
         coalesce(regexp_matches(msg_value, '{TX_RE}'), false) AS matched
  FROM (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM transaction_feed)
"""

VALID_TRANSACTIONS = f"""
  SELECT topic_partition, msg_offset, msg_time, a AS account_id, m AS amount,
         CAST(t AS TIMESTAMP) AS transaction_time
  FROM ({DECODED_TRANSACTIONS}) WHERE matched AND a IS NOT NULL AND m IS NOT NULL AND t IS NOT NULL
"""

CLICK_RE = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2}):(\d{3})$"


def _click_part(i: int) -> str:
    return f"CAST(regexp_extract(try(json_extract_string(msg_value, '$.timestamp')), '{CLICK_RE}', {i}) AS INTEGER)"


DECODED_CLICKS = f"""
  SELECT topic_partition, msg_offset, msg_time,
         CASE WHEN {json_object_test('msg_value')}
               AND regexp_matches(try(json_extract_string(msg_value, '$.timestamp')), '{CLICK_RE}')
               AND {_click_part(4)} BETWEEN 1 AND 12
              THEN try(make_timestamp({_click_part(3)}, {_click_part(2)}, {_click_part(1)},
                        {_click_part(4)} % 12, {_click_part(5)},
                        {_click_part(6)} + {_click_part(7)} / 1000.0)) END AS click_time,
         CASE WHEN {json_object_test('msg_value')}
              THEN try(json_extract_string(msg_value, '$.page')) END AS page
  FROM (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM click_feed)
"""

VALID_CLICKS = f"""
  SELECT topic_partition, msg_offset, msg_time, click_time, page
  FROM ({DECODED_CLICKS}) WHERE click_time IS NOT NULL AND page IS NOT NULL
"""

VALID_PAYMENTS = f"""
  SELECT topic_partition, msg_offset, msg_time,
         try(json_extract_string(msg_value, '$.createTime')) AS create_time,
         try_cast(try(json_extract(msg_value, '$.orderId')) AS BIGINT) AS order_id,
         try_cast(try(json_extract(msg_value, '$.payAmount')) AS DOUBLE) AS pay_amount,
         try_cast(try(json_extract(msg_value, '$.payPlatform')) AS INTEGER) AS pay_platform,
         try_cast(try(json_extract(msg_value, '$.provinceId')) AS INTEGER) AS province_id
  FROM (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM payment_feed)
  WHERE {json_object_test('msg_value')}
"""

PROVINCE_NAME = """CASE province_id WHEN 0 THEN 'Beijing' WHEN 1 THEN 'Shanghai'
  WHEN 2 THEN 'Hangzhou' WHEN 3 THEN 'Shenzhen' WHEN 4 THEN 'Jiangxi' WHEN 5 THEN 'Chongqing'
  WHEN 6 THEN 'Xizang' END"""

FINAL_FARES = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id
      ORDER BY arrival_time DESC, total_fare DESC, tip DESC NULLS LAST) AS rn
    FROM taxi_fares) WHERE rn = 1
"""


def minute_watermarks(rows: str, event: str, arrival: str, delay_ms: int = 0) -> str:
    """(arrival_minute, watermark) over a subquery ``rows``."""
    return f"""
  SELECT arrival_minute,
         max(mx) OVER (ORDER BY arrival_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL {int(delay_ms)} MILLISECONDS AS watermark
  FROM (SELECT date_trunc('minute', {arrival}) AS arrival_minute, max({event}) AS mx
        FROM ({rows}) GROUP BY 1)
"""
