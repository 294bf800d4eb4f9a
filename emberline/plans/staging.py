"""From raw feed rows to the staging table: one cleaned row per incident.

Plan shape: scan (only the source columns of the staging columns asked for)
-> drop rows whose key is null or a missing-value token (pushed into the
scan) -> keep the earliest copy per incident number (one ``min_by``
aggregation, combined map-side) -> projections that clean every column.
Cleaning follows deduplication because it is row-local and never changes the
key, so only surviving rows are parsed.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import (
    coerce_count, coerce_double, collect_actions, combine_date_time, null_if_token,
    split_address,
)
from emberline.functions.geo import coerce_coordinate, coordinates_from_tokens, point_tokens
from emberline.functions.timestamps import parse_timestamps
from emberline.operators.dedup import keep_first
from emberline.schemas import (
    NULL_TOKENS, ACTION_COLUMNS, COUNT_MEASURES, DOUBLE_MEASURES, FEED_TEXT_COLUMNS, PASSTHROUGH_TEXT,
    STAGING_COLUMNS,
)
from emberline.sources.feed import POSITION, Feed

log = logging.getLogger(__name__)

KEY = "incident_number"

def null_tokens(rows: DataFrame, columns: tuple[str, ...] = FEED_TEXT_COLUMNS) -> DataFrame:
    """Null every missing-value token in the given text columns, row by row."""
    return rows.withColumns({c: null_if_token(F.col(c)) for c in columns if c in rows.columns})


def _flag(value: bool | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(bool(value))


# Raw feed columns each staging column is cleaned from.
SOURCES_OF: dict[str, tuple[str, ...]] = {
    KEY: (KEY,),
    "incident_datetime": ("call_date", "call_time"),
    "address": ("address",), "block": ("address",), "street": ("address",),
    "intersection_directions": ("address",),
    "actions_taken": ACTION_COLUMNS,
    "latitude": ("geo_point",), "longitude": ("geo_point",),
    **{c: (c,) for c in PASSTHROUGH_TEXT},
    **{c: (c,) for c in DOUBLE_MEASURES},
    **{c: (c,) for c in COUNT_MEASURES},
}


def source_columns(columns: tuple[str, ...] | list[str]) -> list[str]:
    """The raw feed columns needed to clean the given staging columns."""
    needed: list[str] = []
    for c in columns:
        for src in SOURCES_OF[c]:
            if src not in needed:
                needed.append(src)
    return needed


def clean_columns(rows: DataFrame, *, has_point: bool | Column = True,
                  has_coordinates: bool | Column = False, has_address: bool | Column = True,
                  has_call_time: bool | Column = True, keep: tuple[str, ...] = (),
                  columns: tuple[str, ...] | list[str] = STAGING_COLUMNS) -> DataFrame:
    """Clean token-nulled feed rows into staging columns (``columns``, by
    default all 25 in staging order), followed by the ``keep`` columns.

    The ``has_*`` flags say whether the source had the point text, separate
    latitude/longitude columns, an address column and an alarm-time column;
    they may be constants (one source) or per-row columns (many CSV files with
    different headers).  Absent text columns are null, absent measures 0.
    """
    has_point, has_coordinates = _flag(has_point), _flag(has_coordinates)
    has_address, has_call_time = _flag(has_address), _flag(has_call_time)
    wanted = set(columns)
    exprs: dict[str, Column] = {KEY: F.col(KEY)}

    if "incident_datetime" in wanted:
        # regular expressions run once per value in their own projection
        rows = parse_timestamps(rows, {"_call_date_ts": "call_date", "_call_time_ts": "call_time"})
        call_date, call_time = F.col("_call_date_ts"), F.col("_call_time_ts")
        exprs["incident_datetime"] = F.when(
            has_call_time, combine_date_time(call_date, call_time)).otherwise(call_date)

    if wanted & {"latitude", "longitude"}:
        rows = rows.withColumn("_point_tokens", point_tokens(F.col("geo_point")))
        lon, lat, _ = coordinates_from_tokens(F.col("_point_tokens"))
        if "latitude" in rows.columns and "longitude" in rows.columns:
            side_lat, side_lon = coerce_coordinate(F.col("latitude")), coerce_coordinate(F.col("longitude"))
        else:
            side_lat = side_lon = F.lit(None).cast("double")
        none = F.lit(None).cast("double")
        exprs["latitude"] = F.when(has_point, lat).when(has_coordinates, side_lat).otherwise(none)
        exprs["longitude"] = F.when(has_point, lon).when(has_coordinates, side_lon).otherwise(none)

    if wanted & {"address", "block", "street", "intersection_directions"}:
        for name, expr in split_address(F.col("address")).items():
            exprs[name] = F.when(has_address, expr).otherwise(F.lit(None).cast("string"))

    if "actions_taken" in wanted:
        exprs["actions_taken"] = collect_actions(*[F.col(c) for c in ACTION_COLUMNS])
    for c in PASSTHROUGH_TEXT:
        exprs[c] = F.col(c)
    for c in DOUBLE_MEASURES:
        exprs[c] = coerce_double(F.col(c))
    for c in COUNT_MEASURES:
        exprs[c] = coerce_count(F.col(c))
    return rows.select(*[exprs[c].alias(c) for c in columns], *keep)


def first_rows(feed: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the smallest position (all rows if fewer).

    Planned as a per-task top-n merged into at most ``n`` rows."""
    return feed.orderBy(POSITION).limit(n)


def keyed_rows(rows: DataFrame) -> DataFrame:
    """Rows whose incident number is present (not null, not a missing-value
    token).  Written as plain predicates so the null test reaches the scan."""
    key = F.col(KEY)
    return rows.where(key.isNotNull() & ~key.isin(list(NULL_TOKENS)))


def build_staging(feed: Feed, max_rows: int | None = None, keep_position: bool = False,
                  columns: tuple[str, ...] | list[str] = STAGING_COLUMNS) -> DataFrame:
    """The staging rows for a feed: missing keys dropped, the earliest copy of
    each incident number kept whole, every column cleaned.

    ``max_rows`` keeps only the first rows of the feed (by position) before
    any filtering, for trial loads.  ``keep_position`` adds the surviving
    row's ``src_row`` after the staging columns.  ``columns`` limits the
    result to some staging columns (the key is always first): only their
    source columns are read and carried through the deduplicating shuffle.
    """
    columns = (KEY, *[c for c in columns if c != KEY])
    wanted = [POSITION, *source_columns(columns)]
    if feed.has_coordinates and ({"latitude", "longitude"} & set(columns)):
        wanted += ["latitude", "longitude"]
    rows = feed.rows.select(*wanted)
    if max_rows is not None:
        rows = first_rows(rows, max_rows)
    survivors = keep_first(keyed_rows(rows), KEY, POSITION)
    return clean_survivors(replace(feed, rows=survivors), keep_position, columns)


def clean_survivors(feed: Feed, keep_position: bool = False, columns: tuple[str, ...] | list[str] = STAGING_COLUMNS) -> DataFrame:
    """The staging rows for feed rows that hold each incident number once."""
    survivors = feed.rows
    cleaned_text = null_tokens(survivors, tuple(c for c in survivors.columns if c not in (KEY, POSITION)))
    return clean_columns(
        cleaned_text,
        has_point=feed.present("geo_point"),
        has_coordinates=feed.has_coordinates,
        has_address=feed.present("address"),
        has_call_time=feed.present("call_time"),
        keep=(POSITION,) if keep_position else (),
        columns=columns,
    )


# ---- plain-SQL statements (DuckDB dialect) -------------------------------------------------
# The staging rules stated in plain SQL over a table named incident_feed, for
# checking the distributed plan; report statements use it as a subquery.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in
                        ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                         "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"))
_NUMBER_SQL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_DECIMAL_TOKEN_SQL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def timestamp_sql(c: str) -> str:
    clock12 = r"(\d{2}:\d{2}:\d{2})\s?(AM|PM|am|pm)"
    return f"""CASE
      WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}Z?')
        THEN try_strptime(replace({c}, 'Z', ''), '%Y-%m-%d')
      WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}Z?')
        THEN try_strptime(replace(replace({c}, 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match({c}, '\\d{{4}}/\\d{{2}}/\\d{{2}}')
        THEN try_strptime({c}, '%Y/%m/%d')
      WHEN regexp_full_match({c}, '\\d{{4}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
        THEN try_strptime({c}, '%Y/%m/%d %H:%M:%S')
      WHEN regexp_full_match({c}, '\\d{{4}}/\\d{{2}}/\\d{{2}} {clock12}')
        THEN try_strptime(upper(regexp_replace({c}, '{clock12}$', '\\1 \\2')), '%Y/%m/%d %I:%M:%S %p')
      WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
        THEN try_strptime({c}, '%m/%d/%Y')
      WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
        THEN try_strptime({c}, '%m/%d/%Y %H:%M:%S')
      WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} {clock12}')
        THEN try_strptime(upper(regexp_replace({c}, '{clock12}$', '\\1 \\2')), '%m/%d/%Y %I:%M:%S %p')
    END"""


def double_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_NUMBER_SQL}') THEN CAST(trim({c}) AS DOUBLE) ELSE 0.0 END"


def count_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{_NUMBER_SQL}') "
            f"THEN CAST(trunc(CAST(trim({c}) AS DOUBLE)) AS BIGINT) ELSE 0 END")


def coordinate_sql(token: str) -> str:
    return f"CASE WHEN regexp_full_match({token}, '{_DECIMAL_TOKEN_SQL[1:-1]}') THEN TRY_CAST({token} AS DOUBLE) END"


ACTIONS_SQL = (
    "list_filter([action_taken_primary, action_taken_secondary, action_taken_other], "
    "lambda x: x IS NOT NULL AND regexp_matches(x, '[^\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]'))"
)

STAGING_SQL = f"""
WITH nulled AS (
  SELECT src_row, {", ".join(f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"
                               for c in FEED_TEXT_COLUMNS)}
  FROM incident_feed),
firsts AS (
  SELECT DISTINCT ON (incident_number) * FROM nulled
  WHERE incident_number IS NOT NULL ORDER BY incident_number, src_row),
parsed AS (
  SELECT *, {timestamp_sql('call_date')} AS date_ts, {timestamp_sql('call_time')} AS time_ts,
         regexp_extract(geo_point, '^[^(]*\\(\\s*([^\\s()]+)\\s+([^\\s()]+)', 1) AS lon_t,
         regexp_extract(geo_point, '^[^(]*\\(\\s*([^\\s()]+)\\s+([^\\s()]+)', 2) AS lat_t,
         coalesce(address, '') AS addr
  FROM firsts),
coords AS (
  SELECT *, {coordinate_sql('lon_t')} AS lon_v, {coordinate_sql('lat_t')} AS lat_v,
         position(' ' IN addr) AS sp,
         position(' ' IN addr) > 1 AND regexp_full_match(split_part(addr, ' ', 1), '[0-9]+') AS numbered
  FROM parsed)
SELECT incident_number, call_number,
       CAST(CASE WHEN date_ts IS NOT NULL AND time_ts IS NOT NULL
            THEN CAST(date_ts AS DATE) + CAST(time_ts AS TIME) END AS TIMESTAMP) AS incident_datetime,
       addr AS address,
       CASE WHEN contains(addr, '/') THEN '' WHEN numbered THEN substr(addr, 1, sp - 1) ELSE '' END AS block,
       CASE WHEN contains(addr, '/') THEN addr WHEN numbered THEN substr(addr, sp + 1) ELSE addr END AS street,
       CASE WHEN contains(addr, '/') THEN 'INTERSEC' END AS intersection_directions,
       battalion, station_area, prime_situation,
       {ACTIONS_SQL} AS actions_taken,
       neighborhood_district, supervisor_district, city, zip_code,
       CASE WHEN lon_v IS NOT NULL AND lat_v IS NOT NULL AND isfinite(lon_v) AND isfinite(lat_v) THEN lat_v ELSE 0.0 END AS latitude,
       CASE WHEN lon_v IS NOT NULL AND lat_v IS NOT NULL AND isfinite(lon_v) AND isfinite(lat_v) THEN lon_v ELSE 0.0 END AS longitude,
       {count_sql('number_units_responding')} AS number_units_responding,
       unit_type,
       {double_sql('property_loss')} AS property_loss,
       {double_sql('acres_burned')} AS acres_burned,
       {count_sql('civilian_injuries')} AS civilian_injuries,
       {count_sql('firefighter_injuries')} AS firefighter_injuries,
       {count_sql('civilian_fatalities')} AS civilian_fatalities,
       {count_sql('firefighter_fatalities')} AS firefighter_fatalities
FROM coords
"""

# The trial load: the same rules over the first 10,000 feed rows by position.
SAMPLE_STAGING_SQL = STAGING_SQL.replace(
    "FROM incident_feed)", "FROM (SELECT * FROM incident_feed ORDER BY src_row LIMIT 10000))", 1)

# Staging with the surviving row's feed position as its first column.
STAGING_WITH_POSITION_SQL = STAGING_SQL.replace(
    "\nSELECT incident_number, call_number,", "\nSELECT src_row, incident_number, call_number,", 1)
