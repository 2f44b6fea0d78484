"""Column expressions for the ad-serving logs. All are built-in Spark functions (codegen, no UDFs).

Log hours are ``yyyyMMddHH`` strings in UTC+8; request ids carry the request time as their first
eight hex digits (unix seconds).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that stand for a missing value in the raw logs.
SENTINELS = ("null", "none", "0", "")

# Zone of the log_hour partition strings.
LOG_ZONE = "+08:00"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_hex24(col) -> Column:
    """True when the value is exactly 24 hex digits."""
    return F.coalesce(_c(col).rlike("^[0-9a-fA-F]{24}$"), F.lit(False))


def request_seconds(col) -> Column:
    """Unix seconds from the first 8 hex digits of a request id; NULL when they are not hex."""
    head = F.substring(_c(col), 1, 8)
    return F.when(head.rlike("^[0-9a-fA-F]{8}$"), F.conv(head, 16, 10).cast("long"))


def hour_start_seconds(col) -> Column:
    """Unix seconds at the start of a ``yyyyMMddHH`` hour in UTC+8; NULL when unreadable."""
    ts = F.try_to_timestamp(F.concat(_c(col), F.lit(" " + LOG_ZONE)), F.lit("yyyyMMddHH XXX"))
    return F.unix_timestamp(ts)


def seconds_to_hour(col) -> Column:
    """``yyyyMMddHH`` (UTC+8) of the hour holding unix second ``col``."""
    return F.date_format(
        F.from_utc_timestamp(F.timestamp_seconds(_c(col)), LOG_ZONE), "yyyyMMddHH"
    )


def hours_between(start_hour: str, end_hour: str):
    """Column expression producing every hour string from start to end inclusive."""
    start = hour_start_seconds(F.lit(start_hour))
    end = hour_start_seconds(F.lit(end_hour))
    return F.transform(F.sequence(start, end, F.lit(3600)), lambda s: seconds_to_hour(s))


def is_digits(col) -> Column:
    return F.coalesce(_c(col).rlike("^[0-9]+$"), F.lit(False))


def is_integer_text(col) -> Column:
    """Optional minus sign followed by digits only."""
    return F.coalesce(_c(col).rlike("^-?[0-9]+$"), F.lit(False))


def clean_platform(col) -> Column:
    return F.lower(F.trim(_c(col)))


def normalize_brand(brand, model) -> Column:
    """Lower-cased brand; when the brand is ``0`` or ``none``, derived from the model name.

    Model substrings are tried in this order: ``mi`` -> xiaomi, ``sm`` -> samsung,
    ``vivo`` -> vivo, ``cph`` -> oppo; otherwise the brand is left as it was.
    """
    b, m = _c(brand), F.lower(_c(model))
    missing = b.isin("0", "none")
    derived = (
        F.when(m.contains("mi"), F.lit("xiaomi"))
        .when(m.contains("sm"), F.lit("samsung"))
        .when(m.contains("vivo"), F.lit("vivo"))
        .when(m.contains("cph"), F.lit("oppo"))
        .otherwise(b)
    )
    return F.when(missing, derived).otherwise(F.lower(b))


EXT_STATS_SCHEMA = "crt array<struct<type:string,id:string>>, tp string, h5_t string"


def ext_stats(col) -> Column:
    """Parse the ``ext_stats`` JSON text; cut or invalid JSON gives NULL fields."""
    return F.from_json(_c(col), EXT_STATS_SCHEMA)


def crt_id(parsed: Column, crt_type: str, default: str = "null") -> Column:
    """Id of the ``crt`` entry of the given type (the last one if repeated), else ``default``."""
    hits = F.filter(parsed["crt"], lambda e: e["type"] == F.lit(crt_type))
    return F.coalesce(F.get(hits, F.size(hits) - 1)["id"], F.lit(default))


def bracket_field(col, pos: int) -> Column:
    """Trimmed ``pos``-th (1-based) comma field of ``[a,b,c,d]`` text; NULL when missing."""
    inner = F.regexp_replace(_c(col), r"^\s*\[|\]\s*$", "")
    return F.trim(F.get(F.split(inner, ","), F.lit(pos - 1)))


def bucketize_time_diff(col) -> Column:
    """Fixed time-gap buckets: null word -> -1; <0 -1, <120 1, <180 2, <240 3, <300 4, <420 5,
    <660 6, <3600 7, <18000 8, else 9."""
    t = _c(col).try_cast("long")
    return (
        F.when(t.isNull(), -1)
        .when(t < 0, -1)
        .when(t < 120, 1)
        .when(t < 180, 2)
        .when(t < 240, 3)
        .when(t < 300, 4)
        .when(t < 420, 5)
        .when(t < 660, 6)
        .when(t < 3600, 7)
        .when(t < 18000, 8)
        .otherwise(9)
        .cast("int")
    )


def bucketize_size(col, width: int = 50, cap: int = 11) -> Column:
    """Package size bucket: null word or <= 0 -> -1, else min(size div width + 1, cap)."""
    s = _c(col).try_cast("long")
    return (
        F.when(s.isNull() | (s <= 0), -1)
        .otherwise(F.least(F.floor(s / width) + 1, F.lit(cap)))
        .cast("int")
    )


def split_tags(col) -> Column:
    """``dmp_tags`` split on byte 0x01 with empty values dropped."""
    return F.filter(F.split(_c(col), "\x01"), lambda x: x != "")


def percent_decode_json(col) -> Column:
    """Undo double percent-encoding of the five JSON punctuation characters, outer layer first."""
    out = _c(col)
    for enc, dec in (("%257B", "%7B"), ("%2522", "%22"), ("%253A", "%3A"), ("%252C", "%2C"), ("%257D", "%7D")):
        out = F.replace(out, F.lit(enc), F.lit(dec))
    for enc, dec in (("%7B", "{"), ("%22", '"'), ("%3A", ":"), ("%2C", ","), ("%7D", "}")):
        out = F.replace(out, F.lit(enc), F.lit(dec))
    return out


def shift_hour(hour: str, hours: int) -> str:
    """``yyyyMMddHH`` moved by ``hours`` (plain calendar arithmetic on a parameter value)."""
    import datetime as _dt

    t = _dt.datetime.strptime(hour, "%Y%m%d%H") + _dt.timedelta(hours=hours)
    return t.strftime("%Y%m%d%H")
