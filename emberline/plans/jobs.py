"""End-to-end jobs: load staging, build the warehouse, write the reports.

Every job writes new run folders and publishes them only after the writes
and their checks succeeded (see ``emberline.sources.tables``), so readers
never see a partial table and a stopped run can simply be started again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emberline.functions.text import numeric_key
from emberline.operators.constraints import failed, key_rule_failures
from emberline.plans import csv_load, load_profiles, quality, repair, report, warehouse
from emberline.plans.staging import KEY, build_staging
from emberline.schemas import DECLARED_STAGING_SCHEMA, HEADER_MAP, STAGING_COLUMNS, WAREHOUSE_SCHEMAS
from emberline.sources import tables
from emberline.sources.csv_files import read_csv_lines
from emberline.sources.feed import Feed, as_feed, read_feed

log = logging.getLogger(__name__)

STAGING_TABLE = "stg_fire_incident"


class PublishBlocked(RuntimeError):
    """A table failed a key rule and was not published."""


@dataclass(frozen=True)
class LoadResult:
    table: str
    path: str
    rows: int
    absent_columns: tuple[str, ...]


def _key_checks(spark: SparkSession, audit_of):
    def check(path: str) -> None:
        bad = failed(audit_of(spark.read.parquet(path)))
        if bad:
            raise PublishBlocked(f"key rules failed: {bad}")
    return check


def publish_staging(staging: DataFrame, warehouse_dir: str, namespace: str | None = None,
                    absent: tuple[str, ...] = ()) -> LoadResult:
    """Write staging to a new run folder, check its key rules on the written
    data, then publish it.  The loaded-row count is observed during the write
    instead of by a second pass."""
    spark = staging.sparkSession
    table = tables.table_dir(warehouse_dir, namespace, STAGING_TABLE)
    observation = Observation("staging_load")
    observed = staging.observe(observation, F.count(F.lit(1)).alias("rows"))
    path = tables.write_and_publish(observed, table, _key_checks(spark, quality.staging_constraint_audit))
    rows = int(observation.get.get("rows", 0))
    if absent:
        log.warning("source columns absent from the feed: %s", ", ".join(absent))
    log.info("staging loaded: %d rows into %s", rows, path)
    return LoadResult(table, path, rows, absent)


def full_refresh(feed: Feed | DataFrame, warehouse_dir: str, namespace: str | None = None,
                 max_rows: int | None = None, numeric_keys: bool = False) -> LoadResult:
    """Daily full load of a feed into staging.  ``max_rows`` limits the load
    to the first rows of the feed, for trial runs.  With ``numeric_keys``,
    incident numbers of digits only count as their number."""
    feed = feed if isinstance(feed, Feed) else as_feed(feed)
    if numeric_keys:
        feed = replace(feed, rows=feed.rows.withColumn(KEY, numeric_key(F.col(KEY))))
    staging = build_staging(feed, max_rows=max_rows)
    return publish_staging(staging, warehouse_dir, namespace, feed.absent)


def read_staging(spark: SparkSession, warehouse_dir: str, namespace: str | None = None) -> DataFrame:
    """The published staging table."""
    return tables.read_published(spark, tables.table_dir(warehouse_dir, namespace, STAGING_TABLE))


def extend_staging(rows: DataFrame, warehouse_dir: str, namespace: str | None = None, absent: tuple[str, ...] = ()) -> LoadResult:
    """Add the staging rows whose incidents the published staging lacks.  Only
    these are written; the publish record then names their folder next to the
    earlier ones.  ``rows`` of the result counts them; a batch that adds none
    publishes nothing.  Loads of one table must not overlap."""
    spark = rows.sparkSession
    table, run_id = tables.table_dir(warehouse_dir, namespace, STAGING_TABLE), tables.new_run_id()
    added = rows.join(read_staging(spark, warehouse_dir, namespace).select(KEY), KEY, "left_anti").select(*STAGING_COLUMNS)
    path = tables.write_run(added, table, run_id)
    count = spark.read.parquet(path).count()
    if count:
        _key_checks(spark, quality.staging_constraint_audit)(path)
        tables.publish(spark, table, run_id, [*tables.published_paths(spark, table), path])
    log.info("staging extended: %d rows into %s", count, path)
    return LoadResult(table, path, count, absent)


def new_incidents(existing: DataFrame, new_feed: Feed | DataFrame) -> DataFrame:
    """One cleaned row per incident number that ``existing`` lacks, taken from
    the earliest copy in the new feed rows."""
    new_feed = new_feed if isinstance(new_feed, Feed) else as_feed(new_feed)
    return build_staging(new_feed).join(existing.select(KEY), KEY, "left_anti").select(*STAGING_COLUMNS)


def merge_staging(existing: DataFrame, new_feed: Feed | DataFrame) -> DataFrame:
    """Existing staging plus its ``new_incidents``.  Existing rows are never
    changed, so applying the same batch twice changes nothing."""
    return existing.select(*STAGING_COLUMNS).unionByName(new_incidents(existing, new_feed))


def staging_upsert(new_feed: Feed | DataFrame, warehouse_dir: str, namespace: str | None = None) -> LoadResult:
    """Merge new feed rows into the published staging, as ``extend_staging`` does."""
    feed = new_feed if isinstance(new_feed, Feed) else as_feed(new_feed)
    return extend_staging(build_staging(feed), warehouse_dir, namespace, feed.absent)


def publish_merged(merged: DataFrame, warehouse_dir: str, name: str, key: str, namespace: str | None = None) -> DataFrame:
    """Write a merged warehouse table to a new run folder, check on the written
    rows that its key is unique and never null, publish it and read it back.
    If the merge fails, readers keep the table they had."""
    spark = merged.sparkSession

    def check(path: str) -> None:
        keys = spark.read.parquet(path).groupBy(key).count()
        if not keys.where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
            raise PublishBlocked(f"{name}: {key} is null or repeated")

    table = tables.table_dir(warehouse_dir, namespace, name)
    tables.write_and_publish(merged, table, check)
    return tables.read_published(spark, table)


WAREHOUSE_TABLES = ("dim_date_time", "dim_battalion", "dim_station_area", "dim_call_type",
                    "dim_prime_situation", "dim_location", "dim_action_taken", "fact_fire_incident")


def _orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> list:
    """The fact's foreign keys that hold values without a dimension row."""
    return warehouse.foreign_key_audit(fact, {
        "date_time_key": (dims["dim_date_time"], "date_key"),
        "location_key": (dims["dim_location"], "location_key"),
        "battalion_id": (dims["dim_battalion"], "battalion_id"),
        "station_id": (dims["dim_station_area"], "station_id"),
        "prime_situation_id": (dims["dim_prime_situation"], "prime_situation_id"),
        "action_taken_id": (dims["dim_action_taken"], "action_taken_id"),
    }).where(F.col("orphans") > 0).collect()


def warehouse_build(feed: Feed | DataFrame, warehouse_dir: str, namespace: str | None = None) -> dict[str, str]:
    """Build and publish the star schema from a feed: seven dimensions and
    the fact.  All tables are written and checked (key rules, orphan keys)
    before any of them is published."""
    feed = feed if isinstance(feed, Feed) else as_feed(feed)
    # staging feeds seven dimensions and the fact: compute it once and cut the
    # lineage at a checkpoint in the shared checkpoint folder
    staged = build_staging(feed, keep_position=True).checkpoint(eager=True)
    spark = staged.sparkSession
    staging = staged.drop("src_row")
    dims = warehouse.build_dimensions(staging)
    dim_tables = {
        "dim_date_time": "dim_date", "dim_battalion": "dim_battalion", "dim_station_area": "dim_station_area",
        "dim_call_type": "dim_call_type", "dim_prime_situation": "dim_prime_situation",
        "dim_location": "dim_location", "dim_action_taken": "dim_action",
    }
    run_id = tables.new_run_id()
    dim_dirs = {name: tables.table_dir(warehouse_dir, namespace, name) for name in dim_tables}
    paths = tables.write_runs({dim_dirs[name]: dims[key] for name, key in dim_tables.items()}, run_id)
    written = {name: (dim_dirs[name], paths[dim_dirs[name]]) for name in dim_tables}
    # the fact takes its keys from the dimensions exactly as written
    stored = {key: spark.read.parquet(written[name][1]) for name, key in dim_tables.items()}
    fact = warehouse.fact_incidents(staged, stored)
    fact_table = tables.table_dir(warehouse_dir, namespace, "fact_fire_incident")
    written["fact_fire_incident"] = (fact_table, tables.write_run(fact, fact_table, run_id))
    back = {name: spark.read.parquet(path) for name, (_, path) in written.items()}
    audited = {
        "location_dim": back["dim_location"], "incident_fact": back["fact_fire_incident"],
        "date_dim": back["dim_date_time"], "battalion_dim": back["dim_battalion"],
        "station_area_dim": back["dim_station_area"], "situation_dim": back["dim_prime_situation"],
        "action_dim": back["dim_action_taken"],
    }
    problems = [bad for name, df in audited.items()
                for bad in key_rule_failures(df, warehouse.WAREHOUSE_RULES[name], table=name)]
    orphans = _orphan_keys(back["fact_fire_incident"], back)
    if problems or orphans:
        raise PublishBlocked(f"warehouse checks failed: {problems} {[tuple(r) for r in orphans]}")
    tables.publish_many(spark, run_id, {table: path for table, path in written.values()})
    return {name: path for name, (_, path) in written.items()}


def incremental_warehouse_load(staged: DataFrame, existing: dict[str, DataFrame], warehouse_dir: str,
                               namespace: str | None = None) -> dict[str, str]:
    """Add a staging load (with ``src_row``) to an existing star schema:
    ``existing`` maps the declared names of six dimensions and the fact to their
    rows.  New members are added to the dimensions, then the incidents are
    merged into the fact with keys from the dimensions as written.  All tables
    are published together, and only if every reloaded incident's keys exist
    and no incident is null or repeated."""
    spark, run_id = staged.sparkSession, tables.new_run_id()
    extended = warehouse.extend_dimensions(staged, existing)
    paths = tables.write_runs({tables.table_dir(warehouse_dir, namespace, name): dim for name, dim in extended.items()}, run_id)
    dims = {name: spark.read.parquet(paths[tables.table_dir(warehouse_dir, namespace, name)]) for name in extended}
    lookups = warehouse.existing_lookups(dims["dim_location"], dims["dim_battalion"], dims["dim_station_area"],
                                         dims["dim_prime_situation"], dims["dim_action_taken"])
    fact_table = tables.table_dir(warehouse_dir, namespace, "fact_fire_incident")
    merged = warehouse.fact_upsert(staged, existing["fact_fire_incident"], lookups)
    paths[fact_table] = tables.write_run(merged, fact_table, run_id)
    fact = spark.read.parquet(paths[fact_table])
    problems = key_rule_failures(fact, warehouse.WAREHOUSE_RULES["incident_fact"], table="fact_fire_incident")
    reloaded = warehouse.numbered_incidents(staged.select("incident_number", "src_row")).select("incident_id")
    orphans = _orphan_keys(fact.join(reloaded, "incident_id", "left_semi"), dims)
    if problems or orphans:
        raise PublishBlocked(f"warehouse checks failed: {problems} {[tuple(r) for r in orphans]}")
    tables.publish_many(spark, run_id, paths)
    return paths


def load_action_bridge(staged: DataFrame, action_dim: DataFrame, warehouse_dir: str, namespace: str | None = None) -> DataFrame:
    """Link a staging load's incidents (with ``src_row``) to all their actions,
    as the fact keeps only the first.  New actions are added to the dimension,
    and both tables are published together; returns the bridge."""
    spark, run_id = staged.sparkSession, tables.new_run_id()
    dim_table, bridge_table = (tables.table_dir(warehouse_dir, namespace, name) for name in ("dim_action_taken", "bridge_incident_action"))
    extended = warehouse.extend_lookup_dim(staged.select(F.explode("actions_taken")), action_dim, "action_taken_id", "action_description")
    paths = {dim_table: tables.write_run(extended, dim_table, run_id)}
    bridge = warehouse.incident_actions(staged, spark.read.parquet(paths[dim_table]))
    paths[bridge_table] = tables.write_run(bridge, bridge_table, run_id)
    tables.publish_many(spark, run_id, paths)
    return tables.read_published(spark, bridge_table)


def repair_warehouse(existing: dict[str, DataFrame], warehouse_dir: str, namespace: str | None = None) -> dict[str, str]:
    """Merge repeated dimension members, point the fact to the remaining ones
    and clear its orphan keys.  ``existing`` maps the declared names of six
    dimensions and the fact to their rows.  All tables are published together,
    once they are written and no key of the fact lacks its dimension row."""
    fact, run_id = existing["fact_fire_incident"], tables.new_run_id()
    spark = fact.sparkSession
    remaining = {name: repair.remaining_keys(existing[name], *of) for name, of in repair.MEMBERS.items()}
    repaired = repair.repaired_dimensions(fact, existing, remaining) | {"fact_fire_incident": repair.repaired_fact(fact, remaining)}
    paths = tables.write_runs({tables.table_dir(warehouse_dir, namespace, name): df for name, df in repaired.items()}, run_id)
    back = {name: spark.read.parquet(paths[tables.table_dir(warehouse_dir, namespace, name)]) for name in repaired}
    orphans = _orphan_keys(back["fact_fire_incident"], back)
    if orphans:
        raise PublishBlocked(f"orphan keys remain: {[tuple(r) for r in orphans]}")
    tables.publish_many(spark, run_id, paths)
    return paths


def profile_csv_loads(lines: DataFrame, warehouse_dir: str, namespace: str | None = None, first: bool = False) -> DataFrame:
    """Profile of staging as it stood after each CSV file was loaded.  The
    profiles of the given files are stored, and added to those of earlier files
    unless this is the ``first`` load.  Files loaded later must bring incidents
    that the earlier ones lack."""
    staged = csv_load.csv_staging_from_records(csv_load.csv_text.records(lines), keep=("file_name",))
    profiles = load_profiles.load_profiles(staged, "file_name", lines.select("file_name"))
    return load_profiles.record_profiles(profiles, tables.table_dir(warehouse_dir, namespace, "load_profiles"), first)


def read_warehouse_table(spark: SparkSession, warehouse_dir: str, name: str, namespace: str | None = None) -> DataFrame:
    return tables.read_published(spark, tables.table_dir(warehouse_dir, namespace, name))


def save_report(datasets: dict[str, DataFrame], report_dir: str, max_parallel: int = 4) -> DataFrame:
    """Write each named dataset as Parquet under a new run folder of
    ``report_dir`` (as concurrent Spark jobs) and publish them together with
    one record; returns the index (dataset, path, rows)."""
    spark = next(iter(datasets.values())).sparkSession
    run_id = tables.new_run_id()
    observations = {name: Observation(f"report_{name}") for name in datasets}
    outputs = {
        f"{report_dir.rstrip('/')}/{name}": df.observe(observations[name], F.count(F.lit(1)).alias("rows"))
        for name, df in datasets.items()
    }
    paths = tables.write_runs(outputs, run_id, max_parallel)
    rows = [(name, paths[f"{report_dir.rstrip('/')}/{name}"], int(observations[name].get.get("rows", 0)))
            for name in datasets]
    tables.publish_many(spark, run_id, paths)
    return spark.createDataFrame(rows, report.REPORT_INDEX_SCHEMA)


def reset_warehouse(spark: SparkSession, warehouse_dir: str, namespace: str | None = None) -> dict[str, str]:
    """Publish every warehouse table (staging, seven dimensions, the fact)
    empty, with its declared layout, under ``namespace``.  Earlier runs stay
    on disk unpublished; readers switch to the empty tables table by table."""
    layouts = {STAGING_TABLE: DECLARED_STAGING_SCHEMA, **WAREHOUSE_SCHEMAS}
    run_id = tables.new_run_id()
    paths = {}
    for name, schema in layouts.items():
        table = tables.table_dir(warehouse_dir, namespace, name)
        paths[name] = tables.write_run(spark.createDataFrame([], schema), table, run_id)
    tables.publish_many(spark, run_id, {tables.table_dir(warehouse_dir, namespace, name): path
                                        for name, path in paths.items()})
    return paths


def reset_with_report(spark: SparkSession, warehouse_dir: str, namespace: str | None = None) -> DataFrame:
    """Reset the warehouse and report, per table, the rows it held (null if it
    did not exist), the rows it holds now and its columns in order."""
    folders = {name: tables.table_dir(warehouse_dir, namespace, name) for name in (STAGING_TABLE, *WAREHOUSE_SCHEMAS)}
    before = {name: tables.read_published(spark, folder).count() if tables.published_paths(spark, folder) else None
              for name, folder in folders.items()}
    reset_warehouse(spark, warehouse_dir, namespace)
    after = {name: tables.read_published(spark, folder) for name, folder in folders.items()}
    return spark.createDataFrame([(name, before[name], df.count(), df.columns) for name, df in after.items()],
                                 "table_name string, rows_before bigint, rows_after bigint, column_names array<string>")


def load_csv_lines(lines: DataFrame, warehouse_dir: str, namespace: str | None = None, max_rows: int | None = None,
                   header_map: dict[str, str] = HEADER_MAP, numeric_keys: bool = False, merge: bool = False) -> LoadResult:
    """Load the lines of CSV files into staging: all of it anew or, with
    ``merge``, only the incidents that staging lacks.  Record counts, malformed
    records and absent headers of each file are written to ``csv_reports``."""
    recs, reports = csv_load.csv_reports(lines, header_map)
    save_report(reports, tables.table_dir(warehouse_dir, namespace, "csv_reports"))
    staging = csv_load.csv_staging_from_records(recs, header_map, numeric_keys, max_rows)
    if merge:
        return extend_staging(staging, warehouse_dir, namespace)
    return publish_staging(staging, warehouse_dir, namespace)


def run_full_refresh(spark: SparkSession, source: str, warehouse_dir: str, namespace: str | None = None,
                     max_rows: int | None = None, source_format: str = "parquet",
                     header_map: dict[str, str] = HEADER_MAP, numeric_keys: bool = False) -> LoadResult:
    """The daily load from a location, with no prompt: ``source`` is a feed
    table (``source_format="parquet"``) or headered CSV export files
    (``"csv"``), whose headers ``header_map`` names (header: working name)."""
    if source_format == "csv":
        return load_csv_lines(read_csv_lines(spark, source), warehouse_dir, namespace, max_rows, header_map, numeric_keys)
    return full_refresh(read_feed(spark, source), warehouse_dir, namespace, max_rows, numeric_keys)
