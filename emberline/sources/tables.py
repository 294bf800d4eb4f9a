"""Write-then-publish table storage.

Each write goes to a fresh run folder of its table; tables only change when a
publish record naming those folders is committed afterwards.  The record of
one run lists every table the run publishes and is written as one file, so a
group of tables (a star schema, a report) changes together.  Readers resolve
the newest record naming their table, so they see either the previous
complete table or the new complete one, never a half-written folder.  A run
that stops before publishing leaves unpublished folders that no reader looks
at, and a rerun simply writes new ones.  A record may name several folders of
one table, so a load can add rows without writing the earlier ones again.

Layout: ``<parent>/<table>/runs/<run id>/`` for data and
``<parent>/_published/<run id>/`` for the records of the tables in
``<parent>``.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_ns", T.LongType()),
])


def table_dir(root: str, namespace: str | None, name: str) -> str:
    ns = f"{namespace}/" if namespace else ""
    return f"{root.rstrip('/')}/{ns}{name}"


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def write_run(df: DataFrame, table: str, run_id: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into a new run folder of ``table``; returns it."""
    path = f"{table}/runs/{run_id}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_runs(outputs: dict[str, DataFrame], run_id: str, max_parallel: int = 4) -> dict[str, str]:
    """Write several tables' run folders; independent writes are submitted as
    concurrent Spark jobs so small tables do not leave the cluster idle.
    ``outputs`` maps each table folder to its rows; returns the run folders."""
    if len(outputs) <= 1 or max_parallel <= 1:
        return {table: write_run(df, table, run_id) for table, df in outputs.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(outputs))) as pool:
        futures = {table: pool.submit(write_run, df, table, run_id) for table, df in outputs.items()}
        return {table: f.result() for table, f in futures.items()}


def _split(table: str) -> tuple[str, str]:
    parent, _, name = table.rstrip("/").rpartition("/")
    return parent, name


def publish_many(spark: SparkSession, run_id: str, written: dict[str, str | list[str]]) -> None:
    """Commit one publish record for several tables that share a parent
    folder: ``written`` maps each table folder to the run folder, or folders,
    that hold its rows from now on."""
    parents = {_split(t)[0] for t in written}
    if len(parents) != 1:
        raise ValueError("tables published together must share a parent folder")
    now = time.time_ns()
    rows = [(_split(table)[1], run_id, path, now) for table, paths in written.items()
            for path in ([paths] if isinstance(paths, str) else paths)]
    record = spark.createDataFrame(rows, _LOG_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{parents.pop()}/_published/{run_id}")


def publish(spark: SparkSession, table: str, run_id: str, path: str | list[str]) -> None:
    """Commit a publish record that points readers of ``table`` at ``path``."""
    publish_many(spark, run_id, {table: path})


def read_records(spark: SparkSession, files: str, schema: T.StructType) -> DataFrame | None:
    """The commit records that the glob ``files`` finds, or None if there are
    none yet.  Any other failure to read them is raised: taken for an empty
    history, it would make a job start over."""
    try:
        return spark.read.schema(schema).json(files)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def published_paths(spark: SparkSession, table: str) -> list[str]:
    """The run folders that the newest publish record of ``table`` names,
    oldest first; none if it was never published."""
    parent, name = _split(table)
    records = read_records(spark, f"{parent}/_published/*/part-*", _LOG_SCHEMA)
    if records is None:
        return []
    latest = (records.where(F.col("table") == name).groupBy("committed_ns", "run_id")
              .agg(F.sort_array(F.collect_list("path")).alias("paths"))
              .orderBy(F.desc("committed_ns"), F.desc("run_id")).first())
    return latest["paths"] if latest else []


def read_published(spark: SparkSession, table: str) -> DataFrame:
    paths = published_paths(spark, table)
    if not paths:
        raise FileNotFoundError(f"no published run for {table}")
    return spark.read.parquet(*paths)


def write_and_publish(df: DataFrame, table: str, checks: Callable[[str], None] | None = None,
                      partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new run folder, run ``checks`` on the written folder,
    then publish it.  Nothing is published if the write or a check fails."""
    spark = df.sparkSession
    run_id = new_run_id()
    path = write_run(df, table, run_id, partition_by)
    if checks is not None:
        checks(path)
    publish(spark, table, run_id, path)
    return path
