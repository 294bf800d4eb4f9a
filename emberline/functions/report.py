"""Report expressions: severity bands, calendar parts and metric formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity bands of property loss, tested in order.
NO_LOSS, LOW, MEDIUM, HIGH = "No losses", "Low", "Medium", "High"
LOW_LIMIT, MEDIUM_LIMIT = 1000.0, 10000.0

# English day names indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
DAY_NAME_WIDTH = 9


def severity_band(loss: Column) -> Column:
    """'No losses' for exactly 0, 'Low' below 1,000 (negatives included),
    'Medium' below 10,000, otherwise 'High'."""
    return (
        F.when(loss == 0, F.lit(NO_LOSS))
        .when(loss < LOW_LIMIT, F.lit(LOW))
        .when(loss < MEDIUM_LIMIT, F.lit(MEDIUM))
        .otherwise(F.lit(HIGH))
    )


def weekday_name(ts: Column) -> Column:
    """English day name of the date, right-padded with spaces to 9 characters.

    Computed from the calendar day number, so no time zone is involved.
    """
    day = F.dayofweek(ts.cast("date"))
    name = F.lit(None).cast("string")
    for number, label in reversed(list(enumerate(DAY_NAMES, start=1))):
        name = F.when(day == number, F.lit(label)).otherwise(name)
    return F.rpad(name, DAY_NAME_WIDTH, " ")


def month_start(ts: Column) -> Column:
    """Midnight on the first day of the timestamp's month, as wall-clock time."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def format_decimal(x: Column, places: int, prefix: str = "", suffix: str = "") -> Column:
    """Fixed-point text rounded half up, 'N/A' when the value is null."""
    rounded = F.round(x.cast("double"), places)
    text = F.concat(F.lit(prefix), F.format_string(f"%.{places}f", rounded), F.lit(suffix))
    return F.when(x.isNull(), F.lit("N/A")).otherwise(text)


def format_metric_value(x: Column) -> Column:
    """Integers as plain digits, 'N/A' for null."""
    return F.coalesce(x.cast("string"), F.lit("N/A"))
