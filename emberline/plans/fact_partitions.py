"""A fact table kept in one folder per period, merged period by period.

The publish record names the folder of every period.  A merge finds the
periods it touches, writes only these anew and names the other folders again,
so its cost follows the load and not the table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources import tables

log = logging.getLogger(__name__)

FACT_TABLE, PERIOD = "fact_fire_incident", "period"
#: How a date names its period.
FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def _with_period(fact: DataFrame, date_col: str, every: str) -> DataFrame:
    return fact.withColumn(PERIOD, F.coalesce(F.date_format(date_col, FORMATS[every]), F.lit("none")))


def _written(rows: DataFrame, table: str, run_id: str) -> dict[str, str]:
    """Write rows to a folder per period; returns period: folder.  Rebalancing
    keeps a period in few files, and splits one that is very large."""
    path = tables.write_run(rows.hint("rebalance", PERIOD), table, run_id, [PERIOD])
    files = rows.sparkSession.read.parquet(path).inputFiles()
    return {folder.rsplit(f"{PERIOD}=", 1)[1]: folder for folder in {file.rsplit("/", 1)[0] for file in files} if f"{PERIOD}=" in folder}


def published_periods(spark: SparkSession, warehouse_dir: str, namespace: str | None = None) -> dict[str, str]:
    """The folder of every period of the published fact."""
    paths = tables.published_paths(spark, tables.table_dir(warehouse_dir, namespace, FACT_TABLE))
    return {path.rsplit(f"{PERIOD}=", 1)[1]: path for path in paths}


def publish_fact(fact: DataFrame, warehouse_dir: str, namespace: str | None = None, date_col: str = "date_time_key",
                 every: str = "day") -> None:
    """Write a whole fact table in periods (``every`` day, month or year; rows
    without a date have one of their own) and publish it."""
    table, run_id = tables.table_dir(warehouse_dir, namespace, FACT_TABLE), tables.new_run_id()
    folders = _written(_with_period(fact, date_col, every), table, run_id)
    tables.publish(fact.sparkSession, table, run_id, list(folders.values()))


def merge_fact(new: DataFrame, warehouse_dir: str, namespace: str | None = None, key: str = "incident_id",
               date_col: str = "date_time_key", every: str = "day") -> list[str]:
    """Merge rows into the published fact: rows of a known ``key`` are replaced,
    even if their date has changed, and others are added.  Only the periods
    that lose or gain rows are written; returns them.  ``every`` must be as the
    fact was published.  Keys of ``new`` must be unique and not null.  Readers
    see the old fact until the merge is whole.  Merges of one fact must not
    overlap."""
    spark = new.sparkSession
    table, run_id = tables.table_dir(warehouse_dir, namespace, FACT_TABLE), tables.new_run_id()
    folders = published_periods(spark, warehouse_dir, namespace)
    new = _with_period(new, date_col, every).checkpoint(eager=True)
    if new.isEmpty():
        return []
    if not new.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
        raise ValueError(f"{key} is null or repeated in the rows to merge")
    fact = spark.read.parquet(*folders.values())
    # two columns tell where the replaced rows are
    moved = _with_period(fact.select(key, date_col), date_col, every).join(new.select(key), key, "left_semi")
    touched = sorted(r[0] for r in new.select(PERIOD).union(moved.select(PERIOD)).distinct().collect())
    old = [folders[p] for p in touched if p in folders]
    rows = new
    if old:
        kept = spark.read.parquet(*old).join(new.select(key), key, "left_anti")
        rows = _with_period(kept, date_col, every).unionByName(new.select(*fact.columns, PERIOD))
    written = _written(rows, table, run_id)
    tables.publish(spark, table, run_id, [*(path for p, path in folders.items() if p not in touched), *written.values()])
    log.info("fact merged: %d of %d periods written", len(touched), len(folders))
    return touched


def read_fact(spark: SparkSession, warehouse_dir: str, namespace: str | None = None) -> DataFrame:
    """The published fact."""
    return spark.read.parquet(*published_periods(spark, warehouse_dir, namespace).values())
