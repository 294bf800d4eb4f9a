"""Incidents that follow each other quickly at one address."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeat_incident_series(staging: DataFrame, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Series of two or more incidents at one address, each at most ``gap``
    after the one before: rekindled fires, repeated alarms.

    Incidents without an address or a time are left out.  Incidents in one
    span as long as the gap always belong together, so they are summed first:
    the busiest address then brings one row per span to the ordered step, not
    one per incident.
    """
    seconds = int(gap.total_seconds())
    if seconds <= 0:
        raise ValueError("the gap must be a second or more")
    at = F.col("incident_datetime")
    since_epoch = (at - F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz")).cast("bigint")
    spans = (staging.where((F.col("address") != "") & at.isNotNull())
             .groupBy("address", F.floor(since_epoch / seconds).alias("span"))
             .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"), F.sum("property_loss").alias("loss")))
    in_order = Window.partitionBy("address").orderBy("span")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > F.lit(gap), F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("series", F.sum("starts").over(in_order))
    return (numbered.groupBy("address", "series")
            .agg(F.min("first").alias("first_incident"), F.max("last").alias("last_incident"),
                 F.sum("n").alias("incidents"), F.sum("loss").alias("total_loss"))
            .where("incidents > 1").drop("series"))
