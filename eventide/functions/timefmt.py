"""Time and number rendering used by the encoders and the console sink."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Click feed time pattern: day first, 12-hour clock without an AM/PM marker.
CLICK_TIME_PATTERN = "dd-MM-yyyy hh:mm:ss:SSS"
# Transaction and payment text times.
PLAIN_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, truncated toward zero (59 s gives 0)."""
    diff = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    # Long remainder keeps the dividend's sign, so this truncates toward zero.
    return ((diff - diff % F.lit(60_000_000)) / F.lit(60_000_000)).cast("long")


def hour_start(ts: Column | str) -> Column:
    return F.date_trunc("hour", _c(ts))


def iso_utc(ts: Column | str) -> Column:
    """ISO-8601 in UTC ending in Z; a 3, 6 or 9 digit fraction only when nonzero."""
    t = _c(ts)
    micros = F.unix_micros(t) - F.unix_seconds(t) * F.lit(1_000_000)
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    # lpad rather than format_string: Java's formatter is slow per row.
    frac = (F.when(micros == 0, F.lit(""))
            .when(micros % 1000 == 0,
                  F.concat(F.lit("."), F.lpad((micros / 1000).cast("int").cast("string"), 3, "0")))
            .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))))
    return F.when(t.isNull(), F.lit(None)).otherwise(F.concat(base, frac, F.lit("Z")))


def _plain_from_scientific(s: Column) -> Column:
    """Rewrite Java's 'd.dddE-n' text as a plain decimal with a digit after the point."""
    m = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 1)
    ip = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 2)
    fp = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 3)
    ex = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 4).cast("int")
    digits = F.concat(ip, fp)
    point = F.length(ip) + ex
    n = F.length(digits)
    int_part = F.when(point <= 0, F.lit("0")).otherwise(
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .otherwise(F.substring(digits, 1, 10_000).substr(F.lit(1), point)))
    frac_part = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(
        F.when(point >= n, F.lit("")).otherwise(digits.substr(point + 1, n)))
    frac_trim = F.regexp_replace(frac_part, "0+$", "")
    frac_final = F.when(frac_trim == "", F.lit("0")).otherwise(frac_trim)
    return F.concat(m, int_part, F.lit("."), frac_final)


def shortest_decimal(value: Column | str, kind: str = "double") -> Column:
    """Shortest decimal text that reads back as the same float or double.

    At least one digit follows the point (40.5, 41.0, 500.0); NaN prints NaN,
    infinities Infinity/-Infinity and null stays null. The digits come from
    Spark's own shortest-form cast; scientific notation is expanded.
    """
    v = _c(value).cast("float" if kind == "float" else "double")
    s = v.cast("string")
    # Only scientific notation needs rewriting; NaN, Infinity and null carry no "E",
    # so one test on the (single) cast result covers every case.
    return F.when(s.contains("E"), _plain_from_scientific(s)).otherwise(s)
