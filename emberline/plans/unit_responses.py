"""The log of units sent to incidents, cleaned to one row per incident and unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import null_if_token
from emberline.functions.timestamps import parse_timestamps
from emberline.operators.dedup import keep_first
from emberline.plans.staging import KEY, keyed_rows, null_tokens
from emberline.sources import tables
from emberline.sources.feed import POSITION, Feed

UNITS_TABLE, QUARANTINE_TABLE = "unit_responses", "unit_responses_quarantine"


def checked_responses(feed: Feed, log: DataFrame) -> DataFrame:
    """The log's rows as they are, with the parsed arrival, the incident's
    alarm, and the ``reason`` to set a row aside (null for good rows)."""
    first = keep_first(keyed_rows(feed.rows.select(POSITION, KEY, "call_time")), KEY, POSITION)
    alarms = parse_timestamps(null_tokens(first, ("call_time",)), {"alarm": "call_time"}).select(F.col(KEY).alias("known"), "alarm")
    rows = log.select("*", null_if_token(F.col("arrival_time")).alias("arrival_text"))
    rows = parse_timestamps(rows, {"arrival": "arrival_text"}).drop("arrival_text")
    reason = (F.when(null_if_token(F.col(KEY)).isNull(), "no incident number").when(null_if_token(F.col("unit")).isNull(), "no unit")
              .when(F.col("known").isNull(), "unknown incident"))
    return rows.join(alarms, F.col(KEY) == F.col("known"), "left").withColumn("reason", reason).drop("known")


def unit_arrivals(checked: DataFrame) -> DataFrame:
    """Per incident and unit: its earliest arrival that is not before the alarm,
    the minutes from the alarm to it, and its place among the incident's units
    (equal times share a place).  Units that never arrived stay, without these."""
    counts = F.col("alarm").isNull() | (F.col("arrival") >= F.col("alarm"))
    units = checked.where("reason IS NULL").groupBy(KEY, "unit").agg(
        F.min("alarm").alias("alarm"), F.min(F.when(counts, F.col("arrival"))).alias("arrival_time"))
    place = F.rank().over(Window.partitionBy(KEY).orderBy(F.col("arrival_time").asc_nulls_last()))
    return units.select(KEY, "unit", "arrival_time", (F.expr("timestampdiff(SECOND, alarm, arrival_time)") / 60).alias("minutes"),
                        F.when(F.col("arrival_time").isNotNull(), place).alias("arrival_rank"))


def load_unit_responses(feed: Feed, log: DataFrame, warehouse_dir: str, namespace: str | None = None) -> DataFrame:
    """Write the unit table and, with their reasons, the log's rows that fit no
    incident; publish both together and return the unit table."""
    spark, run_id = log.sparkSession, tables.new_run_id()
    checked = checked_responses(feed, log).checkpoint()
    units, aside = (tables.table_dir(warehouse_dir, namespace, name) for name in (UNITS_TABLE, QUARANTINE_TABLE))
    tables.publish_many(spark, run_id, tables.write_runs({
        units: unit_arrivals(checked), aside: checked.where("reason IS NOT NULL").select(*log.columns, "reason")}, run_id))
    return tables.read_published(spark, units)
