"""Every job and report over a folder of the standard Parquet tables.

Each function takes ``(spark, tables_dir)``: ``tables_dir`` holds
``incident_feed.parquet``, ``incident_csv_lines.parquet`` and the warehouse
snapshot tables (``incident_fact``, ``location_dim``, ``date_dim``,
``battalion_dim``, ``station_area_dim``, ``situation_dim``, ``action_dim``).
Reports over staging build it from the feed in the same plan, so each report
is one lazy query from the raw rows.  Jobs that write (loads, merges,
warehouse builds) keep their tables under the session's checkpoint folder
(``spark.checkpoint.dir``) and return the published result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from emberline.plans import csv_load, hotspots, jobs, quality, report, series, unit_responses, warehouse
from emberline.plans.staging import build_staging
from emberline.schemas import STAGING_COLUMNS
from emberline.session import checkpoint_root
from emberline.sources.feed import read_feed

SAMPLE_ROWS = 10_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, tables_dir: str):
    return read_feed(spark, f"{tables_dir.rstrip('/')}/incident_feed.parquet")


def staging(spark: SparkSession, tables_dir: str, columns=STAGING_COLUMNS) -> DataFrame:
    """Staging rows built from the feed (not written).  ``columns`` names the
    staging columns a report uses, so only their sources are scanned and
    shuffled."""
    return build_staging(feed(spark, tables_dir), columns=columns)


# Staging columns each report reads.
DATETIME, LOSS, UNITS = "incident_datetime", "property_loss", "number_units_responding"
INJURY = ("civilian_injuries", "firefighter_injuries")
LOCATION = ("address", "block", "street", "intersection_directions", "neighborhood_district",
            "supervisor_district", "city", "zip_code", "latitude", "longitude")


def work_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where jobs over ``tables_dir`` keep their written tables: a folder of
    the shared checkpoint location named after a hash of the input's whole
    path, so no two inputs share tables or streaming state and a later session
    finds its own again."""
    tag = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()
    return f"{checkpoint_root(spark)}/emberline/{tag}"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "incident_csv_lines")


# ---- row-level cleaning views -------------------------------------------------------

def null_tokens(spark, tables_dir):
    """Every feed text column with missing-value tokens turned into null."""
    return quality.token_nulled(feed(spark, tables_dir).rows)


def parse_timestamps(spark, tables_dir):
    """Incident date and alarm time parsed per feed row, and their combination."""
    return quality.parsed_timestamps(feed(spark, tables_dir).rows)


def point_coordinates(spark, tables_dir):
    """Longitude and latitude read from the point text (0.0 pair when unreadable)."""
    return quality.point_coordinates(feed(spark, tables_dir).rows)


def split_address(spark, tables_dir):
    """Address, block, street and intersection flag per feed row."""
    return quality.address_parts(feed(spark, tables_dir).rows)


def collect_actions(spark, tables_dir):
    """The three action columns packed into one ordered list."""
    return quality.actions_lists(feed(spark, tables_dir).rows)


def coerce_measures(spark, tables_dir):
    """Loss, acres and the five counts as numbers, unknown values 0."""
    return quality.coerced_measures(feed(spark, tables_dir).rows)


def dedup_keep_first(spark, tables_dir):
    """Per incident number: the surviving (earliest) feed position and the copies."""
    return quality.first_copies(feed(spark, tables_dir).rows)


# ---- loads --------------------------------------------------------------------------

def full_refresh(spark, tables_dir):
    """Load the feed into staging, publish it, and return the published rows."""
    root = work_dir(spark, tables_dir)
    jobs.full_refresh(feed(spark, tables_dir), root, namespace="full_refresh")
    return jobs.read_staging(spark, root, namespace="full_refresh")


def sample_refresh(spark, tables_dir):
    """Trial load of the first 10,000 feed rows."""
    root = work_dir(spark, tables_dir)
    jobs.full_refresh(feed(spark, tables_dir), root, namespace="sample_refresh", max_rows=SAMPLE_ROWS)
    return jobs.read_staging(spark, root, namespace="sample_refresh")


def csv_refresh(spark, tables_dir):
    """Load the raw CSV files into staging and publish it; the record counts,
    malformed records and absent columns of each file are written next to it."""
    root = work_dir(spark, tables_dir)
    jobs.load_csv_lines(lines(spark, tables_dir), root, namespace="csv_refresh")
    return jobs.read_staging(spark, root, namespace="csv_refresh")


def ignition_cause_load(spark, tables_dir):
    """Load the ignition causes from the raw CSV files, numeric incident keys
    on; the mapped headers that each file lacks are reported next to them."""
    root = work_dir(spark, tables_dir)
    recs = csv_load.csv_text.records(lines(spark, tables_dir))
    jobs.save_report({"schema_report": csv_load.csv_text.schema_report(recs, csv_load.IGNITION_HEADERS)},
                     f"{root}/ignition_cause_load/audit")
    return jobs.publish_merged(csv_load.ignition_causes(recs), root, "ignition_causes", "incident_number", "ignition_cause_load")


def load_profile_history(spark, tables_dir):
    """Profile of staging after each CSV file was loaded."""
    return jobs.profile_csv_loads(lines(spark, tables_dir), work_dir(spark, tables_dir), "load_profile_history", first=True).withColumnRenamed(
        "load", "file_name")


def latlon_coordinates(spark, tables_dir):
    """Separate latitude/longitude columns of CSV files without a point column, coerced."""
    return csv_load.latlon_coordinates(lines(spark, tables_dir))


def csv_record_audit(spark, tables_dir):
    """Per CSV file: header fields, records, short and long records, blank
    lines; the malformed records are written to a quarantine dataset."""
    _, reports = csv_load.csv_reports(lines(spark, tables_dir))
    jobs.save_report({"csv_quarantine": reports["csv_quarantine"]}, f"{work_dir(spark, tables_dir)}/csv_record_audit")
    return reports["csv_record_audit"]


def feed_schema_report(spark, tables_dir):
    """Per CSV file: absent mapped columns and unknown headers."""
    return csv_load.feed_schema_report(lines(spark, tables_dir))


# ---- feed checks --------------------------------------------------------------------

def duplicate_key_count(spark, tables_dir):
    """Repeated incident numbers in the feed and their surplus rows."""
    return quality.duplicate_key_count(feed(spark, tables_dir).rows)


def duplicate_key_detail(spark, tables_dir):
    """Per repeated incident number: copies, first/last position, disagreement."""
    return quality.duplicate_key_detail(feed(spark, tables_dir).rows)


def load_audit(spark, tables_dir):
    """Row counts along the load (raw, keyless, duplicates removed, staging)."""
    return quality.load_audit(feed(spark, tables_dir).rows)


def parse_failure_profile(spark, tables_dir):
    """Per parsed feed column: present values and failed parses."""
    return quality.parse_failure_profile(feed(spark, tables_dir).rows)


# ---- staging reports ----------------------------------------------------------------

def date_range(spark, tables_dir):
    """Earliest and latest incident date."""
    return report.date_range(staging(spark, tables_dir, (DATETIME,)))


def reconcile_counts(spark, tables_dir):
    """Staging against fact row counts, difference and ratio."""
    return quality.reconcile_counts(staging(spark, tables_dir, ("incident_number",)),
                                    table(spark, tables_dir, "incident_fact"))


def location_attribute_conflicts(spark, tables_dir):
    """Addresses whose staging rows disagree on location attributes."""
    return quality.location_attribute_conflicts(staging(spark, tables_dir, LOCATION))


def staging_constraint_audit(spark, tables_dir):
    """Violations of every declared staging rule."""
    return quality.staging_constraint_audit(staging(spark, tables_dir))


def summary_metrics(spark, tables_dir):
    # staging feeds both the one-pass statistics and the exact median: build it once
    """The nine labelled report metrics as text."""
    shared = staging(spark, tables_dir, (DATETIME, UNITS, LOSS, *INJURY)).checkpoint(eager=True)
    return report.summary_metrics(shared, table(spark, tables_dir, "incident_fact"))


def column_profile(spark, tables_dir):
    # 25 distinct counts expand every row 25 times: profile a checkpointed
    # staging rather than recomputing the cleaning inside the expansion
    """Null count, null percentage and exact distinct count per staging column."""
    return report.column_profile(staging(spark, tables_dir).checkpoint(eager=True))


def approx_column_profile(spark, tables_dir):
    """The same with HyperLogLog++ distinct estimates."""
    return report.approx_column_profile(staging(spark, tables_dir).checkpoint(eager=True))


def top_battalions(spark, tables_dir):
    """Five busiest battalions, null a category."""
    return report.top_battalions(staging(spark, tables_dir, ("battalion",)))


def top_districts(spark, tables_dir):
    """Five busiest supervisor districts, null a category."""
    return report.top_districts(staging(spark, tables_dir, ("supervisor_district",)))


def monthly_trend(spark, tables_dir):
    """Incidents, total loss and mean units per month."""
    return report.monthly_trend(staging(spark, tables_dir, (DATETIME, LOSS, UNITS)))


def neighborhood_stats(spark, tables_dir):
    """Per neighbourhood: incidents, mean loss, injuries, ranked."""
    return report.neighborhood_stats(staging(spark, tables_dir, ("neighborhood_district", LOSS, *INJURY)))


def top_neighborhoods(spark, tables_dir):
    """The ten busiest neighbourhoods."""
    return report.top_neighborhoods(staging(spark, tables_dir, ("neighborhood_district", LOSS, *INJURY)))


def severity_distribution(spark, tables_dir):
    """Incidents per loss severity band."""
    return report.severity_distribution(staging(spark, tables_dir, (LOSS,)))


def severity_share(spark, tables_dir):
    """Each band's share of all incidents."""
    return report.severity_share(staging(spark, tables_dir, (LOSS,)))


def hourly_pattern(spark, tables_dir):
    """Incidents per hour of day."""
    return report.hourly_pattern(staging(spark, tables_dir, (DATETIME,)))


def weekday_pattern(spark, tables_dir):
    """Incidents per day name."""
    return report.weekday_pattern(staging(spark, tables_dir, (DATETIME,)))


def response_metrics(spark, tables_dir):
    """Mean units, exact median loss, injury rate."""
    shared = staging(spark, tables_dir, (UNITS, LOSS, *INJURY)).checkpoint(eager=True)
    return report.response_metrics(shared)


def units_loss_density(spark, tables_dir):
    """Incidents per (units, loss bin): the scatter plot at bounded size."""
    return report.units_loss_density(staging(spark, tables_dir, (UNITS, LOSS)))


def approx_loss_quantiles(spark, tables_dir):
    """Approximate loss quantiles within a fixed rank error."""
    return report.approx_loss_quantiles(staging(spark, tables_dir, (LOSS,)))


def approx_top_addresses(spark, tables_dir):
    """Approximate ten busiest addresses with bounded memory."""
    return report.approx_top_addresses(staging(spark, tables_dir, ("address",)))


def neighborhood_monthly_trend(spark, tables_dir):
    """Incidents and loss per neighbourhood and month."""
    return report.neighborhood_monthly_trend(
        staging(spark, tables_dir, ("neighborhood_district", DATETIME, LOSS)))


def battalion_severity(spark, tables_dir):
    """Incidents per battalion and severity band."""
    return report.battalion_severity(staging(spark, tables_dir, ("battalion", LOSS)))


def location_incident_history(spark, tables_dir):
    """Per address: incidents, first/last time, loss, injuries."""
    return report.location_incident_history(
        staging(spark, tables_dir, ("address", DATETIME, LOSS, *INJURY)))


def top_addresses(spark, tables_dir):
    """The ten busiest addresses."""
    return report.top_addresses(staging(spark, tables_dir, ("address",)))


def validation_report(spark, tables_dir):
    """Write every validation table as a named dataset; returns the index.
    Staging is computed once and checkpointed, then read by every table."""
    shared = staging(spark, tables_dir).checkpoint(eager=True)
    datasets = report.validation_tables(shared, table(spark, tables_dir, "incident_fact"))
    return jobs.save_report(datasets, f"{work_dir(spark, tables_dir)}/validation_report")


def chart_datasets(spark, tables_dir):
    """Write the six chart datasets; returns the index."""
    shared = staging(spark, tables_dir).checkpoint(eager=True)
    return jobs.save_report(report.chart_tables(shared),
                            f"{work_dir(spark, tables_dir)}/chart_datasets")


# ---- warehouse ----------------------------------------------------------------------

def dim_date(spark, tables_dir):
    """Date dimension."""
    return warehouse.dim_date(staging(spark, tables_dir, (DATETIME,)))


def dim_battalion(spark, tables_dir):
    """Battalion dimension with dense keys."""
    return warehouse.dim_battalion(staging(spark, tables_dir, ("battalion",)))


def dim_station_area(spark, tables_dir):
    """Station-area dimension with dense keys."""
    return warehouse.dim_station_area(staging(spark, tables_dir, ("station_area",)))


def dim_prime_situation(spark, tables_dir):
    """Situation dimension with dense keys."""
    return warehouse.dim_prime_situation(staging(spark, tables_dir, ("prime_situation",)))


def dim_action(spark, tables_dir):
    """Action dimension with dense keys."""
    return warehouse.dim_action(staging(spark, tables_dir, ("actions_taken",)))


def dim_location(spark, tables_dir):
    """Location dimension, one row per address."""
    return warehouse.dim_location(staging(spark, tables_dir, LOCATION))


def warehouse_build(spark, tables_dir):
    """Build, check and publish the star schema; returns the published fact."""
    root = work_dir(spark, tables_dir)
    jobs.warehouse_build(feed(spark, tables_dir), root, namespace="warehouse")
    return jobs.read_warehouse_table(spark, root, "fact_fire_incident", namespace="warehouse")


def _existing_lookups(spark, tables_dir):
    return warehouse.existing_lookups(
        table(spark, tables_dir, "location_dim"), table(spark, tables_dir, "battalion_dim"),
        table(spark, tables_dir, "station_area_dim"), table(spark, tables_dir, "situation_dim"),
        table(spark, tables_dir, "action_dim"))


def resolve_dimension_keys(spark, tables_dir):
    """Staging incidents with their keys in an existing warehouse."""
    keyed = staging(spark, tables_dir, ("address", "battalion", "station_area", "prime_situation", "actions_taken"))
    return warehouse.resolve_dimension_keys(keyed, _existing_lookups(spark, tables_dir))


def foreign_key_audit(spark, tables_dir):
    """Per fact foreign key: non-null rows and orphans."""
    def t(name):
        return table(spark, tables_dir, name)

    return warehouse.foreign_key_audit(t("incident_fact"), {
        "date_time_key": (t("date_dim"), "date_key"),
        "location_key": (t("location_dim"), "location_key"),
        "battalion_id": (t("battalion_dim"), "battalion_id"),
        "station_id": (t("station_area_dim"), "station_id"),
        "prime_situation_id": (t("situation_dim"), "prime_situation_id"),
        "action_taken_id": (t("action_dim"), "action_taken_id"),
    })


def constraint_audit(spark, tables_dir):
    """Violations of the declared warehouse rules."""
    names = ("location_dim", "incident_fact", "date_dim", "battalion_dim", "station_area_dim",
             "situation_dim", "action_dim")
    return warehouse.constraint_audit({n: table(spark, tables_dir, n) for n in names})


def location_dim_upsert(spark, tables_dir):
    """The existing location dimension plus new addresses, keyed after the maximum."""
    merged = warehouse.location_dim_upsert(staging(spark, tables_dir, LOCATION),
                                           table(spark, tables_dir, "location_dim"))
    return jobs.publish_merged(merged, work_dir(spark, tables_dir), "dim_location", "location_key", "location_dim_upsert")


def fact_upsert(spark, tables_dir):
    """The existing fact with reloaded incidents replaced and new ones added."""
    staged = build_staging(feed(spark, tables_dir), keep_position=True).checkpoint(eager=True)
    merged = warehouse.fact_upsert(staged, table(spark, tables_dir, "incident_fact"),
                                   _existing_lookups(spark, tables_dir))
    return jobs.publish_merged(merged, work_dir(spark, tables_dir), "fact_fire_incident", "incident_id", "fact_upsert")


def fact_reconciliation(spark, tables_dir):
    """Incidents on which staging and the fact disagree, and in which columns."""
    staged = build_staging(feed(spark, tables_dir), keep_position=True)
    fact = table(spark, tables_dir, "incident_fact")
    return warehouse.fact_reconciliation(
        warehouse.incoming_fact_rows(staged, fact, _existing_lookups(spark, tables_dir)), fact)


def _existing_warehouse(spark, tables_dir):
    names = {"dim_date_time": "date_dim", "dim_location": "location_dim", "dim_battalion": "battalion_dim",
             "dim_station_area": "station_area_dim", "dim_prime_situation": "situation_dim",
             "dim_action_taken": "action_dim", "fact_fire_incident": "incident_fact"}
    return {name: table(spark, tables_dir, source) for name, source in names.items()}


def warehouse_repair(spark, tables_dir):
    """Merge repeated members of the existing dimensions, clear the fact's
    orphan keys, publish all tables together; returns the repaired fact."""
    root = work_dir(spark, tables_dir)
    jobs.repair_warehouse(_existing_warehouse(spark, tables_dir), root, "warehouse_repair")
    return jobs.read_warehouse_table(spark, root, "fact_fire_incident", "warehouse_repair")


def incident_action_bridge(spark, tables_dir):
    """Every action of every staging incident, by key of the action dimension."""
    staged = build_staging(feed(spark, tables_dir), keep_position=True, columns=("incident_number", "actions_taken")).checkpoint()
    return jobs.load_action_bridge(staged, table(spark, tables_dir, "action_dim"), work_dir(spark, tables_dir), "incident_action_bridge")


def incremental_warehouse_load(spark, tables_dir):
    """Extend the existing dimensions from staging, merge its incidents into
    the fact, publish all tables together; returns the published fact."""
    root, namespace = work_dir(spark, tables_dir), "incremental_warehouse_load"
    staged = build_staging(feed(spark, tables_dir), keep_position=True).checkpoint(eager=True)
    jobs.incremental_warehouse_load(staged, _existing_warehouse(spark, tables_dir), root, namespace)
    return jobs.read_warehouse_table(spark, root, "fact_fire_incident", namespace)


def star_loss_by_battalion_year(spark, tables_dir):
    """Fact incidents and exact loss per battalion and year."""
    return warehouse.star_loss_by_battalion_year(
        table(spark, tables_dir, "incident_fact"), table(spark, tables_dir, "battalion_dim"),
        table(spark, tables_dir, "date_dim"))


def star_neighborhood_loss(spark, tables_dir):
    """Fact incidents, exact loss and injuries per neighbourhood."""
    return warehouse.star_neighborhood_loss(
        table(spark, tables_dir, "incident_fact"), table(spark, tables_dir, "location_dim"))



# ---- streaming ----------------------------------------------------------------------

def _ingest(spark, tables_dir):
    from emberline.streaming import ingest
    root = f"{work_dir(spark, tables_dir)}/ingest"
    # a glob makes the file source watch the folder for this table's files
    ingest.run_ingest(ingest.feed_stream(spark, f"{tables_dir.rstrip('/')}/incident_feed.parque[t]"), root)
    return ingest, root


def streaming_refresh(spark, tables_dir):
    """Ingest the feed as a stream into append-only staging; the rows so far."""
    ingest, root = _ingest(spark, tables_dir)
    return ingest.read_staging(spark, root)


def streaming_monthly_trend(spark, tables_dir):
    """Monthly totals maintained by the streaming ingest."""
    ingest, root = _ingest(spark, tables_dir)
    return ingest.monthly_totals(spark, root)


def streaming_daily_counts(spark, tables_dir):
    """Daily totals maintained by the streaming ingest."""
    ingest, root = _ingest(spark, tables_dir)
    return ingest.daily_totals(spark, root)


# ---- further rollups ----------------------------------------------------------------

def address_normalisation_report(spark, tables_dir):
    """Addresses that differ only by case, trailing spaces or Unicode composition."""
    return quality.address_variants(staging(spark, tables_dir, ("address",)))


def incident_response_intervals(spark, tables_dir):
    """Per battalion, minutes from the alarm to the first unit on scene."""
    return quality.response_intervals(feed(spark, tables_dir), table(spark, tables_dir, "unit_responses"))


def unit_response_load(spark, tables_dir):
    """Units sent to each incident with their arrival; log entries that fit no
    incident are set aside."""
    return unit_responses.load_unit_responses(feed(spark, tables_dir), table(spark, tables_dir, "unit_responses"),
                                              work_dir(spark, tables_dir), "unit_response_load")


def incident_hotspots(spark, tables_dir):
    """Incidents per map cell and how far the cell stands out."""
    return hotspots.incident_hotspots(staging(spark, tables_dir, ("latitude", "longitude")))


def repeat_incident_series(spark, tables_dir):
    """Series of incidents at one address, each within 24 hours of the one before."""
    return series.repeat_incident_series(staging(spark, tables_dir, ("address", DATETIME, LOSS)))


def yearly_summary(spark, tables_dir):
    """Per year: incidents, loss, mean units, injuries, fatalities."""
    cols = (DATETIME, LOSS, UNITS, *INJURY, "civilian_fatalities", "firefighter_fatalities")
    return report.yearly_summary(staging(spark, tables_dir, cols))


def station_area_workload(spark, tables_dir):
    """Per station area: incidents, loss, mean units, ranked."""
    return report.station_area_workload(staging(spark, tables_dir, ("station_area", LOSS, UNITS)))
