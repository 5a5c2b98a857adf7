"""Column expressions shared by the jobs.

All are built from Spark's native functions, so they stay inside whole-stage
code generation.  Time arithmetic uses zone-less timestamps throughout, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """The Unix epoch as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Channels that describe the rig state rather than a measurement; the extremes
# report leaves them out.
STATE_CHANNELS = ("ACTC", "ACTC2", "DBTM", "DMEA", "DRTM")

# Threshold above which a reading is flagged as a spike.
HIGH_READING = 5000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_ts(ms: str | Column) -> Column:
    """Epoch milliseconds to a zone-less timestamp, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", col(ms), epoch())


def epoch_seconds_to_ts(sec: str | Column) -> Column:
    """Whole epoch seconds to a zone-less timestamp."""
    return F.timestamp_add("SECOND", col(sec), epoch())


def epoch_fraction_to_ts(sec: str | Column) -> Column:
    """Epoch seconds with a fraction to a zone-less timestamp (microseconds)."""
    micros = F.round(col(sec) * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, epoch())


def ts_to_epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch of a zone-less timestamp (floored)."""
    return F.timestamp_diff("SECOND", epoch(), col(ts))


def mixed_epoch_seconds(text: str | Column) -> Column:
    """Epoch seconds of dates as people write them; null for any other text.

    All-digit text is epoch seconds or finer: its first ten digits count.
    Other text is an ISO date, with or without a time, in UTC unless it ends
    with an offset.
    """
    t = F.trim(col(text))
    zone = F.regexp_extract(t, r":[0-9.]+(Z|[+-][0-9]{2}:[0-9]{2})$", 1)
    moment = F.substring(t, F.lit(1), F.length(t) - F.length(zone)).try_cast("timestamp_ntz")
    return (F.when(t.rlike("^[0-9]+$"), F.substring(t, 1, 10).cast("bigint"))
            .otherwise(ts_to_epoch_seconds(moment) - F.coalesce(utc_offset_seconds(zone), F.lit(0))))


def floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("bigint")


def utc_offset_seconds(offset: str | Column) -> Column:
    """'+HH:MM' / '-HH:MM' as signed seconds; null for any other text."""
    o = col(offset)
    ok = o.rlike(r"^[+-][0-9]{2}:[0-9]{2}$")
    mag = (F.substring(o, 2, 2).cast("int") * 3600 + F.substring(o, 5, 2).cast("int") * 60)
    signed = F.when(F.substring(o, 1, 1) == "-", -mag).otherwise(mag)
    return F.when(ok, signed)


def well_local_time(date: str | Column, logs_offset: str | Column,
                    timeshift: str | Column) -> Column:
    """Stored UTC date shifted by the rig's UTC offset, minus its clock shift."""
    shift = utc_offset_seconds(logs_offset) - col(timeshift).cast("bigint")
    return F.timestamp_add("SECOND", shift, col(date))


def code_text(code: str | Column) -> Column:
    """Numeric code as text: integer text when whole, plain decimal otherwise."""
    c = col(code)
    whole = c == F.floor(c)
    decimal = F.regexp_replace(c.try_cast("decimal(38,12)").cast("string"), "0+$", "")
    return F.when(whole, F.floor(c).cast("bigint").cast("string")).otherwise(F.coalesce(decimal, c.cast("string")))


def reading_flag(value: str | Column, high: float = HIGH_READING) -> Column:
    """'high' above the spike threshold, 'zero' at 0, else null."""
    v = col(value)
    return F.when(v > F.lit(high), F.lit("high")).when(v == 0, F.lit("zero"))


def clean_unit(unit: str | Column) -> Column:
    """Replace the HTML entities for superscript 3 and 2 by the digits."""
    return F.replace(F.replace(col(unit), F.lit("&#179;"), F.lit("3")),
                     F.lit("&#178;"), F.lit("2"))


def dash_field(key: str | Column, n: int) -> Column:
    """n-th (1-based) '-'-separated field of a key; null when it has fewer fields."""
    parts = F.split(col(key), "-", -1)
    return F.when(F.size(parts) >= n, F.get(parts, n - 1))


def product_device(key: str | Column) -> Column:
    """Device number of a product key such as 'GBOX-07' (second field)."""
    return dash_field(key, 2)


def product_host(key: str | Column) -> Column:
    """Host family of a product key, lower-cased (first field)."""
    return F.lower(dash_field(key, 1))


def join_name_parts(*parts: str | Column) -> Column:
    """Join name parts with single spaces, skipping null ones."""
    return F.concat_ws(" ", *[col(p) for p in parts])


def join_name_parts_skip_blank(*parts: str | Column) -> Column:
    """Join name parts with single spaces, skipping null and blank ones; null if none."""
    kept = [F.when(F.trim(col(p)) != "", col(p)) for p in parts]
    joined = F.concat_ws(" ", *kept)
    return F.when(joined != "", joined)


def format_duration(seconds: str | Column) -> Column:
    """'H:MM:SS', '1 day, H:MM:SS' or 'N days, H:MM:SS' for whole seconds."""
    s = col(seconds).cast("bigint")
    days = F.floor(s / 86400).cast("bigint")
    rest = s - days * 86400
    hms = F.format_string("%d:%02d:%02d", F.floor(rest / 3600).cast("bigint"),
                          F.floor((rest % 3600) / 60).cast("bigint"), rest % 60)
    return (F.when(days == 0, hms)
            .when(days == 1, F.concat(F.lit("1 day, "), hms))
            .otherwise(F.concat(days.cast("string"), F.lit(" days, "), hms)))


def gib(nbytes: str | Column) -> Column:
    """Bytes as GiB rounded to two places, ties to even."""
    return F.bround(col(nbytes).cast("double") / F.lit(1024.0 ** 3), 2)


def ts_text(ts: str | Column, pattern: str) -> Column:
    """Format a zone-less timestamp from its fields, whatever the session time zone.

    ``pattern`` is one of 'yyyy-MM-dd', 'yyyy-MM', 'HH', 'yyyyMMdd_HHmmss' or
    'yyyy-MM-dd HH:mm:ss'.  (``date_format`` would pass through the session
    zone and shift wall times that fall into a daylight-saving gap.)
    """
    t = col(ts)
    y, mo, d = F.year(t), F.month(t), F.dayofmonth(t)
    h, mi, s = F.hour(t), F.minute(t), F.second(t)
    forms = {
        "yyyy-MM-dd": ("%04d-%02d-%02d", (y, mo, d)),
        "yyyy-MM": ("%04d-%02d", (y, mo)),
        "HH": ("%02d", (h,)),
        "yyyyMMdd_HHmmss": ("%04d%02d%02d_%02d%02d%02d", (y, mo, d, h, mi, s)),
        "yyyy-MM-dd HH:mm:ss": ("%04d-%02d-%02d %02d:%02d:%02d", (y, mo, d, h, mi, s)),
    }
    fmt, parts = forms[pattern]
    return F.when(t.isNotNull(), F.format_string(fmt, *parts))
