"""Timestamp repair and parsing, hour rounding and calendar features.

All times are wall-clock ``timestamp_ntz`` values, so results never depend on
the session time zone.  Parsing is a chain of built-in string expressions, not
a per-row parser: repair the text, recognise one of the accepted layouts, pull
rewrite it into one dash layout and let Spark's string-to-timestamp cast validate it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormgauge.functions.text import strip

MICROS_PER_HOUR = 3_600_000_000


def epoch() -> Column:
    """1970-01-01 00:00 as a wall-clock timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Already-canonical text (no padding, no placeholder times, no 00 month or day)
# is handed straight to Spark's own string-to-timestamp cast.
_CANONICAL = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) [0-9]{2}:[0-9]{2}(:[0-9]{2})?$"
# ISO minute times with a Z, and zero-padded day/month/year with a 12-hour clock hour and AM/PM.
_ISO_MINUTE = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T[0-9]{2}:[0-9]{2}Z$"
_CLOCK_12H = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2])[AaPp][Mm]$"
# Dash dates: the first token has exactly three dash-separated parts.
_DASH_ONLY = r"^([^ -]*-[^ -]*-[^ -]*)$"
_DASH_EXTRA = r"^([^ -]*-[^ -]*-[^ -]*) ([^ ]*)( .*)?$"
# Day-first slash dates with a 24-hour time, and with a 12-hour clock hour (1-12) and AM/PM.
_DMY_24H = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})$"
_DMY_12H = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]) ?[AaPp][Mm]$"
# The only layout handed to the cast: year-month-day hour:minute[:second], year not 0000.
_YMD = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?$"
# Raw 12-hour texts whose clock hour needs shifting: 1-11 PM (+12 hours) and 12 AM (-12 hours).
_RAW_PM = r"(?U)^\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} +(0?[1-9]|1[01]) *[Pp][Mm]\s*$"
_RAW_12AM = r"(?U)^\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} +12 *[Aa][Mm]\s*$"


def repair_time_text(c: Column) -> Column:
    """Normalise raw time text before layout matching.

    Strip; replace ``99:99`` by ``00:00`` and ``99:61`` by ``00:01``; turn every
    ``T`` into a space and drop every ``Z``; strip again and collapse runs of
    spaces.  When the first token is a dash date of exactly three parts, the
    time is the second token (``00:00`` when absent), any further token (such
    as a detached AM/PM) is dropped, and a month or day ``00`` becomes ``01``.

    Every step rewrites the previous result once, so the expression grows
    linearly and compiles into compact generated code.
    """
    s = strip(c)
    s = F.replace(s, F.lit("99:99"), F.lit("00:00"))
    s = F.replace(s, F.lit("99:61"), F.lit("00:01"))
    s = F.replace(s, F.lit("T"), F.lit(" "))
    s = F.replace(s, F.lit("Z"), F.lit(""))
    s = F.regexp_replace(strip(s), " {2,}", " ")
    s = F.regexp_replace(s, _DASH_ONLY, "$1 00:00")
    s = F.regexp_replace(s, _DASH_EXTRA, "$1 $2")
    s = F.regexp_replace(s, r"^([^ -]*)-00-", "$1-01-")
    return F.regexp_replace(s, r"^([^ -]*-[^ -]*)-00 ", "$1-01 ")


def parse_timestamp(c: Column, day_first: bool = True) -> Column:
    """Parse mixed-layout time text into ``timestamp_ntz``; anything unreadable gives null.

    Accepted after :func:`repair_time_text`: ``y-m-d H:M[:S]``; ``d/m/y H:M``;
    ``d/m/y h AM|PM`` with a clock hour 1-12 in any letter case (12 AM is
    midnight).  ``day_first=False`` reads slash dates month first instead.
    Impossible dates and times, and year 0, give null.

    Slash layouts are rewritten into the dash layout (12-hour times keep
    their clock hour, shifted afterwards), the result must match the dash
    layout exactly, and Spark's own string-to-timestamp cast then validates
    the calendar.  The common clean layouts (dash, ISO with Z, padded
    12-hour) are recognised first by one pattern each and skip the repair.
    """
    order = "$3-$2-$1" if day_first else "$3-$1-$2"
    s = repair_time_text(c)
    s = F.regexp_replace(s, _DMY_24H, order + " $4:$5")
    s = F.regexp_replace(s, _DMY_12H, order + " $4:00")
    repaired = F.regexp_extract(s, _YMD, 0).try_cast("timestamp_ntz")
    # As in the repair, every T is a space and every Z goes.
    marked = F.translate(c, "TZ", " ")
    shift = F.when(marked.rlike(_RAW_PM), F.lit(12)).when(marked.rlike(_RAW_12AM), F.lit(-12)).otherwise(F.lit(0))
    slow = F.timestamp_add("HOUR", shift, repaired)
    ok_year = F.substring(c, 1, 4) != "0000"
    canonical = c.rlike(_CANONICAL) & ~c.contains("99:") & ok_year
    iso = c.rlike(_ISO_MINUTE) & ~c.contains("99:") & ok_year
    if day_first:
        day, month = F.substring(c, 1, 2), F.substring(c, 4, 2)
    else:
        day, month = F.substring(c, 4, 2), F.substring(c, 1, 2)
    clock = F.concat(F.substring(c, 7, 4), F.lit("-"), month, F.lit("-"), day, F.lit(" "), F.substring(c, 12, 2), F.lit(":00"))
    clock_ts = clock.try_cast("timestamp_ntz")
    h12 = F.substring(c, 12, 2)
    pm = F.upper(F.substring(c, 14, 2)) == "PM"
    clock_shift = F.when(pm & (h12 != "12"), 12).when(~pm & (h12 == "12"), -12).otherwise(0)
    return (
        F.when(canonical, c.try_cast("timestamp_ntz"))
        .when(iso, F.substring(c, 1, 16).try_cast("timestamp_ntz"))
        .when(c.rlike(_CLOCK_12H) & (F.substring(c, 7, 4) != "0000"), F.timestamp_add("HOUR", clock_shift, clock_ts))
        .otherwise(slow)
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, whatever the session zone.

    Built from the calendar day and the time of day, which carry no zone, so
    no daylight-saving gap or offset of the session's zone can shift it.
    """
    days = F.unix_date(ts.cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def from_epoch_micros(micros: Column) -> Column:
    """The wall-clock timestamp ``micros`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros.cast("bigint"), epoch())


def round_to_hour(ts: Column) -> Column:
    """The nearest whole hour; an exact half hour goes to the even hour since the epoch.

    ``rint`` rounds half to even.  Microseconds divided by 3.6e9 give exact
    halves for half hours, and any other time of years 1 to 2200 stays on its
    side of the half-hour line (the quotient's rounding error is far below
    one microsecond's share of an hour).  ``ts`` appears once, which keeps the
    expression small when ``ts`` is itself a parse expression that filters
    inline.
    """
    hours = F.rint(epoch_micros(ts) / F.lit(float(MICROS_PER_HOUR)))
    return F.timestamp_add("HOUR", hours.cast("bigint"), epoch())


def day_name(ts: Column) -> Column:
    """Full English day name (Monday to Sunday)."""
    return F.date_format(ts, "EEEE")


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(ts) >= 5


def is_rush_hour(hour: Column) -> Column:
    """1 for hours 7-9 and 16-19 inclusive, else 0 (null hour stays null)."""
    return F.when(hour.isNull(), F.lit(None).cast("int")).when(
        hour.between(7, 9) | hour.between(16, 19), F.lit(1)
    ).otherwise(F.lit(0))


def calendar_columns(ts: Column) -> list[Column]:
    """``day_of_week``, ``is_weekend``, ``hour`` and ``is_rush_hour`` of an unrounded time."""
    hour = F.hour(ts)
    return [
        day_name(ts).alias("day_of_week"),
        is_weekend(ts).alias("is_weekend"),
        hour.cast("int").alias("hour"),
        is_rush_hour(hour).cast("int").alias("is_rush_hour"),
    ]


def season_of_month(month: Column) -> Column:
    """Winter for December to February, Spring March to May, Summer June to August, else Autumn."""
    return (
        F.when(month.isNull(), F.lit(None).cast("string"))
        .when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Autumn"))
    )
