"""Row-level cleaning views and data-quality checks on the raw feed and on
staging."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions import coerce_count, coerce_double, collect_actions, is_number, split_address
from emberline.functions.geo import coordinates_from_tokens, point_tokens
from emberline.functions.timestamps import combine_date_time, parse_timestamps
from emberline.operators.constraints import LENGTH, NOT_NULL, RANGE, UNIQUE, Rule, audit
from emberline.operators.dedup import duplicate_counts, keep_first, key_copies
from emberline.plans import staging as staging_sql
from emberline.plans.staging import KEY, STAGING_SQL, keyed_rows, null_tokens
from emberline.schemas import (
    ACTION_COLUMNS, COUNT_MEASURES, DOUBLE_MEASURES, FEED_TEXT_COLUMNS, NULL_TOKENS,
)
from emberline.sources.feed import POSITION, Feed

# ---- per-row views of each cleaning rule -------------------------------------

def address_variants(staging: DataFrame) -> DataFrame:
    """Addresses that are one after composing accents (NFC), lower-casing and
    dropping trailing spaces, where two or more exact texts share that form.
    Each distinct address is normalised once."""
    @F.pandas_udf("string")
    def normalised(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: unicodedata.normalize("NFC", text).lower().rstrip(" "))

    exact = staging.where(F.col("address") != "").groupBy("address").count()
    return exact.withColumn("normalised_address", normalised("address")).groupBy("normalised_address").agg(
        F.count("*").alias("variants"), F.sum("count").alias("incidents"),
        F.array_sort(F.collect_list("address")).alias("addresses")).where("variants > 1")


def response_intervals(feed: Feed, unit_responses: DataFrame) -> DataFrame:
    """Per battalion: incidents, those with an interval, and the mean and exact
    median minutes from the alarm to the first unit that arrived after it.
    Missing and unreadable times and arrivals before the alarm are ignored."""
    first = keep_first(keyed_rows(feed.rows.select(POSITION, KEY, "battalion", "call_time")), KEY, POSITION)
    alarms = parse_timestamps(null_tokens(first, ("battalion", "call_time")), {"alarm": "call_time"}).select(KEY, "battalion", "alarm")
    arrivals = parse_timestamps(null_tokens(unit_responses.select(KEY, "arrival_time"), ("arrival_time",)), {"arrival": "arrival_time"})
    waits = alarms.join(arrivals.where("arrival IS NOT NULL"), KEY).where("arrival >= alarm").groupBy(KEY).agg(
        F.min(F.expr("timestampdiff(SECOND, alarm, arrival)")).alias("seconds"))
    return alarms.join(waits, KEY, "left").groupBy("battalion").agg(
        F.count("*").alias("incidents"), F.count("seconds").alias("timed_incidents"),
        (F.avg("seconds") / 60).alias("avg_minutes"), (F.percentile("seconds", F.lit(0.5)) / 60).alias("median_minutes"))


def token_nulled(feed_rows: DataFrame) -> DataFrame:
    """Every feed text column with missing-value tokens turned into null."""
    return null_tokens(feed_rows.select(POSITION, *FEED_TEXT_COLUMNS))


def parsed_timestamps(feed_rows: DataFrame) -> DataFrame:
    """Per feed row: parsed incident date, alarm time and their combination."""
    rows = null_tokens(feed_rows.select(POSITION, "call_date", "call_time"), ("call_date", "call_time"))
    parsed = parse_timestamps(rows, {"call_date_ts": "call_date", "call_time_ts": "call_time"})
    return parsed.select(
        POSITION, "call_date_ts", "call_time_ts",
        combine_date_time(F.col("call_date_ts"), F.col("call_time_ts")).alias("incident_datetime"),
    )


def point_coordinates(feed_rows: DataFrame) -> DataFrame:
    """Per feed row: longitude and latitude from the point text (0.0 pair
    when unreadable)."""
    rows = null_tokens(feed_rows.select(POSITION, "geo_point"), ("geo_point",))
    staged = rows.withColumn("_tokens", point_tokens(F.col("geo_point")))
    lon, lat, _ = coordinates_from_tokens(F.col("_tokens"))
    return staged.select(POSITION, lon.alias("longitude"), lat.alias("latitude"))


def address_parts(feed_rows: DataFrame) -> DataFrame:
    """Per feed row: address ('' when missing), block, street, intersection flag."""
    rows = null_tokens(feed_rows.select(POSITION, "address"), ("address",))
    parts = split_address(F.col("address"))
    return rows.select(POSITION, *[parts[c].alias(c) for c in
                                   ("address", "block", "street", "intersection_directions")])


def actions_lists(feed_rows: DataFrame) -> DataFrame:
    """Per feed row: the ordered list of non-blank actions."""
    rows = null_tokens(feed_rows.select(POSITION, *ACTION_COLUMNS), ACTION_COLUMNS)
    return rows.select(POSITION, collect_actions(*[F.col(c) for c in ACTION_COLUMNS]).alias("actions_taken"))


def coerced_measures(feed_rows: DataFrame) -> DataFrame:
    """Per feed row: the seven measures as numbers, unknown values 0."""
    cols = ("number_units_responding", "property_loss", "acres_burned", "civilian_injuries",
            "firefighter_injuries", "civilian_fatalities", "firefighter_fatalities")
    rows = null_tokens(feed_rows.select(POSITION, *cols), cols)
    out = [POSITION]
    for c in cols:
        out.append((coerce_double(F.col(c)) if c in DOUBLE_MEASURES else coerce_count(F.col(c))).alias(c))
    return rows.select(*out)


# ---- feed-level checks ----------------------------------------------------------

def first_copies(feed_rows: DataFrame) -> DataFrame:
    """Per present incident number: the first feed position and the copies."""
    return key_copies(keyed_rows(feed_rows.select(POSITION, KEY)), KEY, POSITION).select(
        KEY, POSITION, "copies")


def duplicate_key_count(rows: DataFrame) -> DataFrame:
    """Keys occurring more than once (keys, not rows) and their surplus rows."""
    return duplicate_counts(keyed_rows(rows.select(KEY)), KEY)


def duplicate_key_detail(feed_rows: DataFrame) -> DataFrame:
    """Per repeated incident number: copies, first and last position, and
    whether any copy differs from the others in a raw value (null equals
    null).  All copies agree exactly when the smallest and largest whole row
    are equal, so one aggregation answers it without pairing rows."""
    keyed = keyed_rows(feed_rows.select(POSITION, *FEED_TEXT_COLUMNS))
    # the key itself is the raw text; compare the raw text of the other columns
    others = [c for c in FEED_TEXT_COLUMNS if c != KEY]
    body = F.struct(*others)
    per_key = keyed.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(POSITION).alias("first_src_row"),
        F.max(POSITION).alias("last_src_row"),
        F.min(body).alias("_lo"),
        F.max(body).alias("_hi"),
    )
    return per_key.where(F.col("copies") >= 2).select(
        KEY, "copies", "first_src_row", "last_src_row",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def load_audit(feed_rows: DataFrame) -> DataFrame:
    """Row counts along the load: raw rows, rows without a key, duplicate
    copies removed and the staging row count."""
    rows = feed_rows.select(KEY).withColumn("_key", F.when(~F.col(KEY).isin(list(NULL_TOKENS)), F.col(KEY)))
    per_key = rows.groupBy("_key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing_keys"),
        F.coalesce(F.sum(F.when(F.col("_key").isNotNull(), F.col("n") - 1)), F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.count("_key").cast("bigint").alias("staging_rows"),
    )


PARSED_COLUMNS = ("call_date", "call_time", "geo_point", "number_units_responding", "property_loss",
                  "acres_burned", "civilian_injuries", "firefighter_injuries", "civilian_fatalities",
                  "firefighter_fatalities")


def parse_failure_profile(feed_rows: DataFrame) -> DataFrame:
    """Per parsed feed column: present values and those the load could not
    parse (nulled timestamps, zeroed points, zero-filled measures)."""
    rows = null_tokens(feed_rows.select(*PARSED_COLUMNS), PARSED_COLUMNS)
    rows = parse_timestamps(rows, {"_date_ts": "call_date", "_time_ts": "call_time"})
    rows = rows.withColumn("_point_tokens", point_tokens(F.col("geo_point")))
    readable = coordinates_from_tokens(F.col("_point_tokens"))[2]
    failures = {
        "call_date": F.col("_date_ts").isNull(),
        "call_time": F.col("_time_ts").isNull(),
        "geo_point": ~F.coalesce(readable, F.lit(False)),
    }
    for c in PARSED_COLUMNS[3:]:
        failures[c] = ~is_number(F.col(c))
    aggs = []
    for i, c in enumerate(PARSED_COLUMNS):
        present = F.col(c).isNotNull()
        aggs.append(F.count_if(present).cast("bigint").alias(f"_p{i}"))
        aggs.append(F.count_if(present & failures[c]).cast("bigint").alias(f"_f{i}"))
    one = rows.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}").alias("present"), F.col(f"_f{i}").alias("failed"))
        for i, c in enumerate(PARSED_COLUMNS)
    ])))


# ---- staging-level checks -------------------------------------------------------

LOCATION_ATTRIBUTES = ("neighborhood_district", "supervisor_district", "city", "zip_code", "latitude", "longitude")


def location_attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Addresses whose staging rows disagree on any location attribute."""
    named = staging.where(F.col("address").isNotNull() & (F.col("address") != ""))
    per_address = named.groupBy("address").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct(F.struct(*LOCATION_ATTRIBUTES)).alias("variants"),
    )
    return per_address.where(F.col("variants") >= 2)


def reconcile_counts(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Staging and fact row counts, their difference and ratio (null when the
    fact is empty)."""
    counts = staging.select(F.lit(1).alias("s"), F.lit(0).alias("f")).unionByName(
        fact.select(F.lit(0).alias("s"), F.lit(1).alias("f")))
    one = counts.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("staging_rows"),
                     F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("fact_rows"))
    return one.select(
        "staging_rows", "fact_rows", (F.col("staging_rows") - F.col("fact_rows")).alias("difference"),
        F.when(F.col("fact_rows") != 0, F.col("staging_rows") / F.col("fact_rows")).alias("ratio"),
    )


INT_LOW, INT_HIGH = -2147483648.0, 2147483647.0

# Declared staging rules: key present and unique, lists and measures present,
# text lengths, numeric ranges.
STAGING_RULES: tuple[Rule, ...] = (
    Rule("incident_number", NOT_NULL),
    Rule("actions_taken", NOT_NULL),
    *[Rule(c, NOT_NULL) for c in ("number_units_responding", "property_loss", "acres_burned",
                                  "civilian_injuries", "firefighter_injuries", "civilian_fatalities",
                                  "firefighter_fatalities")],
    Rule("incident_number", UNIQUE),
    *[Rule(c, LENGTH, 20) for c in ("incident_number", "call_number", "battalion", "station_area")],
    *[Rule(c, LENGTH, 200) for c in ("address", "prime_situation")],
    *[Rule(c, LENGTH, 100) for c in ("block", "street", "intersection_directions",
                                     "neighborhood_district", "unit_type")],
    *[Rule(c, LENGTH, 50) for c in ("supervisor_district", "city")],
    Rule("zip_code", LENGTH, 10),
    Rule("latitude", RANGE, 1000), Rule("longitude", RANGE, 1000),
    Rule("property_loss", RANGE, 1e10), Rule("acres_burned", RANGE, 1e6),
    *[Rule(c, RANGE, INT_HIGH, low=INT_LOW) for c in COUNT_MEASURES],
)


def staging_constraint_audit(staging: DataFrame) -> DataFrame:
    """Violations of every declared staging rule, zero included."""
    return audit(staging, STAGING_RULES).select("column_name", "rule", "violations")


# ---- plain-SQL statements (DuckDB dialect) over the raw feed -----------------------------------
# The same results stated in plain SQL, for checking the distributed plans.

_TOKEN_LIST = "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', " \
              "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"

FIRST_COPIES_SQL = f"""
SELECT incident_number, min(src_row) AS src_row, count(*) AS copies
FROM incident_feed
WHERE incident_number IS NOT NULL AND incident_number NOT IN ({_TOKEN_LIST})
GROUP BY incident_number
"""

DUPLICATE_KEY_COUNT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT incident_number, count(*) AS n FROM incident_feed
      WHERE incident_number IS NOT NULL AND incident_number NOT IN ({_TOKEN_LIST})
      GROUP BY incident_number) k
"""

LOAD_AUDIT_SQL = f"""
WITH k AS (
  SELECT CASE WHEN incident_number IN ({_TOKEN_LIST}) THEN NULL ELSE incident_number END AS key
  FROM incident_feed)
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE key IS NULL) AS BIGINT) AS missing_keys,
       CAST(count(key) - count(DISTINCT key) AS BIGINT) AS duplicates_removed,
       CAST(count(DISTINCT key) AS BIGINT) AS staging_rows
FROM k
"""

DUPLICATE_KEY_DETAIL_SQL = f"""
WITH keyed AS (
  SELECT * FROM incident_feed
  WHERE incident_number IS NOT NULL AND incident_number NOT IN ({_TOKEN_LIST})),
firsts AS (
  SELECT DISTINCT ON (incident_number) * FROM keyed ORDER BY incident_number, src_row),
per_key AS (
  SELECT incident_number, count(*) AS copies, min(src_row) AS first_src_row, max(src_row) AS last_src_row
  FROM keyed GROUP BY incident_number HAVING count(*) >= 2)
SELECT p.incident_number, p.copies, p.first_src_row, p.last_src_row,
       bool_or(
         k.call_number IS DISTINCT FROM f.call_number OR k.call_date IS DISTINCT FROM f.call_date OR
         k.call_time IS DISTINCT FROM f.call_time OR k.address IS DISTINCT FROM f.address OR
         k.city IS DISTINCT FROM f.city OR k.zip_code IS DISTINCT FROM f.zip_code OR
         k.battalion IS DISTINCT FROM f.battalion OR k.station_area IS DISTINCT FROM f.station_area OR
         k.supervisor_district IS DISTINCT FROM f.supervisor_district OR
         k.neighborhood_district IS DISTINCT FROM f.neighborhood_district OR
         k.geo_point IS DISTINCT FROM f.geo_point OR k.prime_situation IS DISTINCT FROM f.prime_situation OR
         k.action_taken_primary IS DISTINCT FROM f.action_taken_primary OR
         k.action_taken_secondary IS DISTINCT FROM f.action_taken_secondary OR
         k.action_taken_other IS DISTINCT FROM f.action_taken_other OR k.unit_type IS DISTINCT FROM f.unit_type OR
         k.number_units_responding IS DISTINCT FROM f.number_units_responding OR
         k.property_loss IS DISTINCT FROM f.property_loss OR k.acres_burned IS DISTINCT FROM f.acres_burned OR
         k.civilian_injuries IS DISTINCT FROM f.civilian_injuries OR
         k.firefighter_injuries IS DISTINCT FROM f.firefighter_injuries OR
         k.civilian_fatalities IS DISTINCT FROM f.civilian_fatalities OR
         k.firefighter_fatalities IS DISTINCT FROM f.firefighter_fatalities OR
         k.ignition_cause IS DISTINCT FROM f.ignition_cause OR
         k.ignition_factor_primary IS DISTINCT FROM f.ignition_factor_primary OR
         k.ignition_factor_secondary IS DISTINCT FROM f.ignition_factor_secondary) AS conflicting
FROM per_key p JOIN keyed k USING (incident_number) JOIN firsts f USING (incident_number)
GROUP BY p.incident_number, p.copies, p.first_src_row, p.last_src_row
"""


def _nulled(column: str) -> str:
    return f"CASE WHEN {column} IN ({_TOKEN_LIST}) THEN NULL ELSE {column} END"


TOKEN_NULLED_SQL = (
    "SELECT src_row, "
    + ", ".join(f"{_nulled(c)} AS {c}" for c in FEED_TEXT_COLUMNS)
    + " FROM incident_feed"
)

ADDRESS_PARTS_SQL = f"""
WITH a AS (SELECT src_row, coalesce({_nulled('address')}, '') AS address FROM incident_feed),
s AS (SELECT src_row, address, contains(address, '/') AS cross_street,
             position(' ' IN address) AS sp,
             position(' ' IN address) > 1
               AND regexp_full_match(split_part(address, ' ', 1), '[0-9]+') AS numbered
      FROM a)
SELECT src_row, address,
       CASE WHEN cross_street THEN '' WHEN numbered THEN substr(address, 1, sp - 1) ELSE '' END AS block,
       CASE WHEN cross_street THEN address WHEN numbered THEN substr(address, sp + 1) ELSE address END AS street,
       CASE WHEN cross_street THEN 'INTERSEC' END AS intersection_directions
FROM s
"""

_WITH_STAGING = f"WITH staging AS ({STAGING_SQL})\n"

LOCATION_ATTRIBUTE_CONFLICTS_SQL = _WITH_STAGING + """
SELECT address, count(*) AS incidents,
       count(DISTINCT {'n': neighborhood_district, 's': supervisor_district, 'c': city, 'z': zip_code,
                       'la': latitude, 'lo': longitude}) AS variants
FROM staging WHERE address IS NOT NULL AND address <> '' GROUP BY address
HAVING count(DISTINCT {'n': neighborhood_district, 's': supervisor_district, 'c': city, 'z': zip_code,
                       'la': latitude, 'lo': longitude}) >= 2"""

RECONCILE_COUNTS_SQL = _WITH_STAGING + """
SELECT s AS staging_rows, f AS fact_rows, s - f AS difference, CASE WHEN f <> 0 THEN s / f END AS ratio
FROM (SELECT (SELECT count(*) FROM staging) AS s, (SELECT count(*) FROM incident_fact) AS f)"""

_NULLED_FEED = "(SELECT src_row, " + ", ".join(f"{_nulled(c)} AS {c}" for c in FEED_TEXT_COLUMNS) + \
    " FROM incident_feed)"

PARSED_TIMESTAMPS_SQL = f"""
SELECT src_row, date_ts AS call_date_ts, time_ts AS call_time_ts,
       CAST(CASE WHEN date_ts IS NOT NULL AND time_ts IS NOT NULL
            THEN CAST(date_ts AS DATE) + CAST(time_ts AS TIME) END AS TIMESTAMP) AS incident_datetime
FROM (SELECT src_row, {staging_sql.timestamp_sql('call_date')} AS date_ts,
             {staging_sql.timestamp_sql('call_time')} AS time_ts FROM {_NULLED_FEED})"""

POINT_COORDINATES_SQL = f"""
SELECT src_row,
       CASE WHEN ok THEN lon_v ELSE 0.0 END AS longitude, CASE WHEN ok THEN lat_v ELSE 0.0 END AS latitude
FROM (SELECT src_row, lon_v, lat_v,
             coalesce(lon_v IS NOT NULL AND lat_v IS NOT NULL AND isfinite(lon_v) AND isfinite(lat_v), false) AS ok
      FROM (SELECT src_row,
                   {staging_sql.coordinate_sql("regexp_extract(geo_point, '^[^(]*\\(\\s*([^\\s()]+)\\s+([^\\s()]+)', 1)")} AS lon_v,
                   {staging_sql.coordinate_sql("regexp_extract(geo_point, '^[^(]*\\(\\s*([^\\s()]+)\\s+([^\\s()]+)', 2)")} AS lat_v
            FROM {_NULLED_FEED}))"""

COERCED_MEASURES_SQL = f"""
SELECT src_row, {staging_sql.count_sql('number_units_responding')} AS number_units_responding,
       {staging_sql.double_sql('property_loss')} AS property_loss,
       {staging_sql.double_sql('acres_burned')} AS acres_burned,
       {staging_sql.count_sql('civilian_injuries')} AS civilian_injuries,
       {staging_sql.count_sql('firefighter_injuries')} AS firefighter_injuries,
       {staging_sql.count_sql('civilian_fatalities')} AS civilian_fatalities,
       {staging_sql.count_sql('firefighter_fatalities')} AS firefighter_fatalities
FROM {_NULLED_FEED}"""

ACTIONS_LISTS_SQL = f"""
SELECT src_row, {staging_sql.ACTIONS_SQL} AS actions_taken FROM {_NULLED_FEED}"""


def _violation_sql(rule: Rule) -> str:
    c = rule.column
    if rule.rule == NOT_NULL:
        return f"count(*) FILTER (WHERE {c} IS NULL)"
    if rule.rule == LENGTH:
        return f"count(*) FILTER (WHERE length({c}) > {int(rule.limit)})"
    if rule.low is not None:
        return f"count(*) FILTER (WHERE {c} < {rule.low} OR {c} > {rule.limit})"
    return f"count(*) FILTER (WHERE abs({c}) >= {rule.limit})"


def audit_sql(table: str, rules: tuple[Rule, ...], with_table: bool = False) -> str:
    """One SELECT per rule over ``table``, unioned."""
    parts = []
    prefix = f"'{table}' AS table_name, " if with_table else ""
    for r in rules:
        if r.rule == UNIQUE:
            count = (f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} "
                     f"WHERE {r.column} IS NOT NULL GROUP BY {r.column} HAVING count(*) > 1))")
            parts.append(f"SELECT {prefix}'{r.column}' AS column_name, '{r.name}' AS rule, "
                         f"CAST({count} AS BIGINT) AS violations")
        else:
            parts.append(f"SELECT {prefix}'{r.column}' AS column_name, '{r.name}' AS rule, "
                         f"CAST({_violation_sql(r)} AS BIGINT) AS violations FROM {table}")
    return "\nUNION ALL\n".join(parts)


STAGING_CONSTRAINT_AUDIT_SQL = _WITH_STAGING + audit_sql("staging", STAGING_RULES)

PARSE_FAILURE_PROFILE_SQL = f"""
WITH v AS (
  SELECT *, {staging_sql.timestamp_sql('call_date')} AS date_ts, {staging_sql.timestamp_sql('call_time')} AS time_ts,
         regexp_extract(geo_point, '^[^(]*\\(\\s*([^\\s()]+)\\s+([^\\s()]+)', 1) AS lon_t,
         regexp_extract(geo_point, '^[^(]*\\(\\s*([^\\s()]+)\\s+([^\\s()]+)', 2) AS lat_t
  FROM {_NULLED_FEED}),
p AS (SELECT *, {staging_sql.coordinate_sql('lon_t')} AS lon_v, {staging_sql.coordinate_sql('lat_t')} AS lat_v FROM v)
SELECT 'call_date' AS column_name, count(call_date) AS present,
       count(*) FILTER (WHERE call_date IS NOT NULL AND date_ts IS NULL) AS failed FROM p
UNION ALL SELECT 'call_time', count(call_time), count(*) FILTER (WHERE call_time IS NOT NULL AND time_ts IS NULL) FROM p
UNION ALL SELECT 'geo_point', count(geo_point),
  count(*) FILTER (WHERE geo_point IS NOT NULL AND NOT coalesce(lon_v IS NOT NULL AND lat_v IS NOT NULL
                   AND isfinite(lon_v) AND isfinite(lat_v), false)) FROM p
""" + "".join(
    f"UNION ALL SELECT '{c}', count({c}), count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, "
    f"'{staging_sql._NUMBER_SQL}')) FROM p\n"
    for c in PARSED_COLUMNS[3:])
