"""Wall-clock timestamp parsing with an ordered list of accepted layouts.

Each text is matched against the layouts below in order; the first layout
that matches decides how its numbers are read, and impossible values
(February 30th, hour 24, minute 61, second 60, month 13) give null.  The
result is a ``timestamp_ntz``: no time zone or daylight-saving shift is ever
applied.

Parsing is split in two steps so each regular expression runs once per value:
``timestamp_layout`` finds the layout, and ``timestamp_from_layout`` takes the
parts from their places, which the layout fixes.  Keep the two in separate
projections (``parse_timestamps`` does this) so the layout is not found anew for
every part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CLOCK = r"(\d{2}):(\d{2}):(\d{2})"
_CLOCK_12 = _CLOCK + r"(?:\s?(AM|PM|am|pm))?"

# Accepted layouts, tried in this order:
# 1. ISO yyyy-MM-dd, optionally 'T' or space and HH:mm:ss, a trailing 'Z' ignored
# 2. yyyy/MM/dd, optionally a space and HH:mm:ss or hh:mm:ss AM/PM
# 3. MM/dd/yyyy, optionally a space and HH:mm:ss or hh:mm:ss AM/PM
ISO_LAYOUT = r"^\d{4}-\d{2}-\d{2}(?:[T ]" + _CLOCK + r")?Z?\z"
YMD_SLASH_LAYOUT = r"^\d{4}/\d{2}/\d{2}(?: " + _CLOCK_12 + r")?\z"
MDY_SLASH_LAYOUT = r"^\d{2}/\d{2}/\d{4}(?: " + _CLOCK_12 + r")?\z"

# Layout codes; MDY reads its first three numbers as month, day, year.
ISO, YMD, MDY = 1, 2, 3


def timestamp_layout(text: Column) -> Column:
    """The code of the first layout the text matches, null if none."""
    return (
        F.when(text.rlike(ISO_LAYOUT), F.lit(ISO))
        .when(text.rlike(YMD_SLASH_LAYOUT), F.lit(YMD))
        .when(text.rlike(MDY_SLASH_LAYOUT), F.lit(MDY))
    )


def timestamp_from_layout(layout: Column, text: Column) -> Column:
    """The ``timestamp_ntz`` of a text with a known layout.

    The text is rearranged into ``yyyy-MM-dd HH:mm:ss`` (12-hour clock times
    converted to 24-hour) and cast; the cast rejects impossible dates and times
    without raising.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length)

    date = F.when(layout == MDY, F.concat(part(7, 4), F.lit("-"), part(1, 2), F.lit("-"), part(4, 2))).otherwise(
        F.translate(part(1, 10), "/", "-"))
    hour = part(12, 2).try_cast("int")
    clock_hour = F.when((hour >= 1) & (hour <= 12), hour % 12 + F.when(F.upper(part(-2, 2)) == "PM", 12).otherwise(0))
    clock = F.when(F.length(text) == 19, part(12, 8)).otherwise(
        F.concat(F.lpad(clock_hour.cast("string"), 2, "0"), part(14, 6)))
    slashed = F.when(F.length(text) == 10, date).otherwise(F.concat(date, F.lit(" "), clock))
    iso = F.rtrim(part(1, 19), F.lit("Z"))
    return F.when(layout == ISO, iso.try_cast("timestamp_ntz")).when(layout.isNotNull(), slashed.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column) -> Column:
    """Parse date or date-time text in one expression (for ad-hoc use; jobs
    over many rows use ``parse_timestamps``)."""
    return timestamp_from_layout(timestamp_layout(text), text)


def parse_timestamps(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add parsed timestamps: ``columns`` maps each output name to its text
    column.  The layout is found once per value in its own projection."""
    staged = df.withColumns({f"_{out}_layout": timestamp_layout(F.col(src)) for out, src in columns.items()})
    parsed = staged.withColumns({out: timestamp_from_layout(F.col(f"_{out}_layout"), F.col(src)) for out, src in columns.items()})
    return parsed.drop(*[f"_{out}_layout" for out in columns])


def combine_date_time(date_ts: Column, time_ts: Column) -> Column:
    """The calendar date of ``date_ts`` with the time of day of ``time_ts``,
    in whole seconds; null when either is null."""
    return F.try_make_timestamp_ntz(
        F.year(date_ts), F.month(date_ts), F.dayofmonth(date_ts),
        F.hour(time_ts), F.minute(time_ts), F.second(time_ts),
    )
