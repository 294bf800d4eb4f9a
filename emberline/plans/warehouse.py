"""The star schema: dimensions with dense surrogate keys, the fact table,
key lookups against an existing warehouse, merges and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.report import weekday_name
from emberline.operators.constraints import LENGTH, NOT_NULL, RANGE, UNIQUE, Rule, audit
from emberline.operators.dedup import keep_first
from emberline.operators.joins import attach_key, unique_lookup
from emberline.operators.ranking import dense_keys, global_row_number
from emberline.plans.staging import STAGING_SQL, STAGING_WITH_POSITION_SQL

INCIDENT_ID_PATTERN = r"^[0-9]{1,18}\z"


# ---- dimensions built from staging ------------------------------------------------

def dim_date(staging: DataFrame) -> DataFrame:
    """One row per calendar date of a non-null incident time, with its parts;
    hour and minute stay null because the key is a date."""
    dates = staging.where(F.col("incident_datetime").isNotNull()).select(
        F.col("incident_datetime").cast("date").alias("date_key")).distinct()
    d = F.col("date_key")
    return dates.select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), weekday_name(d).alias("day_of_week"),
        F.lit(None).cast("int").alias("hour"), F.lit(None).cast("int").alias("minute"),
    )


def _lookup_dim(staging: DataFrame, column: str, id_col: str, name_col: str) -> DataFrame:
    keys = dense_keys(staging, column, id_col)
    return keys.select(id_col, F.col(column).alias(name_col))


def dim_battalion(staging: DataFrame) -> DataFrame:
    """Distinct battalions (exact text) with dense keys in code-point order."""
    return _lookup_dim(staging, "battalion", "battalion_id", "battalion_name")


def dim_station_area(staging: DataFrame) -> DataFrame:
    """Distinct station areas (exact text) with dense keys."""
    return _lookup_dim(staging, "station_area", "station_id", "station_area")


def dim_prime_situation(staging: DataFrame) -> DataFrame:
    """Distinct primary situations with dense keys."""
    return _lookup_dim(staging, "prime_situation", "prime_situation_id", "description")


def dim_action(staging: DataFrame) -> DataFrame:
    """Distinct actions from any position of the action lists, dense keys."""
    actions = staging.select(F.explode("actions_taken").alias("action_description"))
    return dense_keys(actions, "action_description", "action_taken_id")


LOCATION_SOURCE = {
    "block": "block", "street": "street", "intersection_dirs": "intersection_directions",
    "neighborhood": "neighborhood_district", "supervisor_district": "supervisor_district",
    "city": "city", "zip_code": "zip_code", "latitude": "latitude", "longitude": "longitude",
}


def location_attributes(staging: DataFrame) -> DataFrame:
    """Per non-empty address: attributes of its row with the smallest incident
    number.  One ``min_by`` aggregation, combined map-side, so the busiest
    address adds one row per task to the shuffle."""
    named = staging.where(F.col("address").isNotNull() & (F.col("address") != ""))
    attrs = F.struct(*[F.col(src).alias(dst) for dst, src in LOCATION_SOURCE.items()])
    return named.groupBy("address").agg(F.min_by(attrs, F.col("incident_number")).alias("_a")).select(
        "address", "_a.*")


def _decimal_coordinates(df: DataFrame, precision: int) -> DataFrame:
    t = f"decimal({precision},6)"
    return df.withColumn("latitude", F.round(F.col("latitude"), 6).try_cast(t)).withColumn(
        "longitude", F.round(F.col("longitude"), 6).try_cast(t))


LOCATION_COLUMNS = ("location_key", "address", "block", "street", "intersection_dirs", "neighborhood",
                    "supervisor_district", "city", "zip_code", "latitude", "longitude")


def dim_location(staging: DataFrame) -> DataFrame:
    """One row per distinct non-empty address, keyed densely in code-point
    order of the address; coordinates as decimal(9,6), null when outside."""
    ranked = global_row_number(location_attributes(staging), "address", "location_key")
    return _decimal_coordinates(ranked, 9).select(*LOCATION_COLUMNS)


# ---- the fact table ----------------------------------------------------------------

FACT_COLUMNS = ("incident_id", "call_number", "date_time_key", "location_key", "battalion_id", "station_id",
                "call_type_id", "prime_situation_id", "action_taken_id", "number_units_responding",
                "units_detail", "property_loss_amount", "acres_burned", "civilian_injuries",
                "firefighter_injuries", "civilian_fatalities", "firefighter_fatalities")
COUNT_COLUMNS = ("number_units_responding", "civilian_injuries", "firefighter_injuries",
                 "civilian_fatalities", "firefighter_fatalities")


def numbered_incidents(staging_with_position: DataFrame) -> DataFrame:
    """Staging rows whose incident number is 1 to 18 ASCII digits, with the
    number as ``incident_id``; of rows giving the same number (such as '0123'
    and '123') the one earlier in the feed wins."""
    numbered = staging_with_position.where(F.col("incident_number").rlike(INCIDENT_ID_PATTERN)).withColumn(
        "incident_id", F.col("incident_number").cast("bigint"))
    return keep_first(numbered, "incident_id", "src_row")


def _with_keys(rows: DataFrame, lookups: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Attach each key: ``lookups[key] = (lookup, staging column, value column)``."""
    out = rows.withColumn("_first_action", F.get(F.col("actions_taken"), 0))
    for key, (lookup, on_col, value_col) in lookups.items():
        out = attach_key(out, lookup.select(value_col, key), on_col, value_col, key)
    return out.drop("_first_action")


def fact_rows(incidents: DataFrame, lookups: dict[str, tuple[DataFrame, str, str]], key_type: str,
              count_type: str, loss_type: str) -> DataFrame:
    keyed = _with_keys(incidents, lookups)
    loss = F.round(F.col("property_loss"), 2).try_cast(loss_type)
    acres = F.round(F.col("acres_burned"), 2).try_cast("decimal(8,2)")
    cols = {
        "incident_id": F.col("incident_id"), "call_number": F.col("call_number"),
        "date_time_key": F.col("incident_datetime").cast("date"),
        "call_type_id": F.lit(None).cast(key_type),
        "units_detail": F.col("unit_type"), "property_loss_amount": loss, "acres_burned": acres,
    }
    for key in ("location_key", "battalion_id", "station_id", "prime_situation_id", "action_taken_id"):
        cols[key] = F.col(key).cast(key_type)
    for c in COUNT_COLUMNS:
        cols[c] = F.col(c).try_cast(count_type)
    return keyed.select(*[cols[c].alias(c) for c in FACT_COLUMNS])


def built_lookups(dims: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, str, str]]:
    """Key lookups from dimensions built out of a staging (``build_dimensions``)."""
    return {
        "location_key": (dims["dim_location"], "address", "address"),
        "battalion_id": (dims["dim_battalion"], "battalion", "battalion_name"),
        "station_id": (dims["dim_station_area"], "station_area", "station_area"),
        "prime_situation_id": (dims["dim_prime_situation"], "prime_situation", "description"),
        "action_taken_id": (dims["dim_action"], "_first_action", "action_description"),
    }


def fact_incidents(staging_with_position: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """The fact table keyed with the given dimensions (by default, those built
    from this same staging)."""
    if dims is None:
        dims = build_dimensions(staging_with_position.drop("src_row"))
    return fact_rows(numbered_incidents(staging_with_position), built_lookups(dims), "int", "int",
                     "decimal(12,2)")


def build_dimensions(staging: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_date": dim_date(staging), "dim_battalion": dim_battalion(staging),
        "dim_station_area": dim_station_area(staging), "dim_prime_situation": dim_prime_situation(staging),
        "dim_action": dim_action(staging), "dim_location": dim_location(staging),
        "dim_call_type": staging.sparkSession.createDataFrame([], "call_type_id int, call_type string"),
    }


# ---- against an existing warehouse ------------------------------------------------

def existing_lookups(location_dim: DataFrame, battalion_dim: DataFrame, station_area_dim: DataFrame,
                     situation_dim: DataFrame, action_dim: DataFrame) -> dict[str, tuple[DataFrame, str, str]]:
    """Key lookups from existing dimension tables; a value held more than
    once resolves to its smallest id."""
    return {
        "location_key": (unique_lookup(location_dim, "address", "location_key"), "address", "address"),
        "battalion_id": (unique_lookup(battalion_dim, "battalion_name", "battalion_id"), "battalion",
                         "battalion_name"),
        "station_id": (unique_lookup(station_area_dim, "station_area", "station_id"), "station_area",
                       "station_area"),
        "prime_situation_id": (unique_lookup(situation_dim, "description", "prime_situation_id"),
                               "prime_situation", "description"),
        "action_taken_id": (unique_lookup(action_dim, "action_description", "action_taken_id"),
                            "_first_action", "action_description"),
    }


def resolve_dimension_keys(staging: DataFrame, lookups: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Every staging incident with its keys in the given dimensions (null when
    the value is null, empty or unmatched)."""
    keyed = _with_keys(staging, lookups)
    return keyed.select("incident_number", *[F.col(k).cast("bigint").alias(k) for k in lookups])


def incoming_fact_rows(staging_with_position: DataFrame, fact: DataFrame,
                       lookups: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """A staging load as rows of an existing fact table, in its column types."""
    new = fact_rows(numbered_incidents(staging_with_position), lookups, "bigint", "bigint", "decimal(16,2)")
    return new.select(*[F.col(c).cast(fact.schema[c].dataType) for c in FACT_COLUMNS])


def fact_upsert(staging_with_position: DataFrame, fact: DataFrame,
                lookups: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """The fact table after merging a staging load: existing rows of
    reloaded incidents replaced, new incidents added, the rest unchanged."""
    new = incoming_fact_rows(staging_with_position, fact, lookups)
    kept = fact.join(new.select("incident_id"), "incident_id", "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(new)


def fact_reconciliation(new: DataFrame, fact: DataFrame) -> DataFrame:
    """Incidents on which a load's fact rows and the fact table disagree: only
    in the load ('missing'), only in the fact ('extra') or 'changed', with the
    columns that differ.  Null equals null only; text compares exactly."""
    others = [c for c in fact.columns if c in FACT_COLUMNS and c != "incident_id"]
    sides = [df.select("incident_id", F.struct(*others).alias(side)) for df, side in ((new, "new"), (fact, "old"))]
    both = sides[0].join(sides[1], "incident_id", "full")
    differing = F.filter(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in others]),
                         lambda name: name.isNotNull())
    status = F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "extra").otherwise("changed")
    found = both.select("incident_id", status.alias("status"), differing.alias("changed_columns"))
    one_sided = F.col("status") != "changed"
    return found.where(one_sided | (F.size("changed_columns") > 0)).withColumn(
        "changed_columns", F.when(one_sided, F.array().cast("array<string>")).otherwise(F.col("changed_columns")))


def extend_lookup_dim(values: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    """A dimension plus the values (one column) that it lacks, null and '' left
    out, keyed after its largest key in order of the value."""
    fresh = values.toDF(name).where(F.col(name) != "").distinct().join(dim.select(name), name, "left_anti")
    top = dim.agg(F.max(key)).first()[0] or 0
    added = global_row_number(fresh, name, key, "bigint").withColumn(key, (F.col(key) + F.lit(int(top))).cast(dim.schema[key].dataType))
    return dim.unionByName(added, allowMissingColumns=True)


def incident_actions(staging_with_position: DataFrame, action_dim: DataFrame) -> DataFrame:
    """Every action of every incident of a load: one row per place in the
    incident's list (from 1), with the action's smallest key."""
    listed = numbered_incidents(staging_with_position).select("incident_id", F.posexplode("actions_taken").alias("place", "action"))
    lookup = unique_lookup(action_dim, "action_description", "action_taken_id")
    return attach_key(listed, lookup, "action", "action_description", "action_taken_id").select(
        "incident_id", (F.col("place") + 1).alias("position"), "action_taken_id")


def extend_dimensions(staging: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Existing dimensions, by declared table name, with the members that a
    staging load brings.  Existing rows and keys stay."""
    dates = dim_date(staging).join(dims["dim_date_time"].select("date_key"), "date_key", "left_anti")
    return {
        "dim_date_time": dims["dim_date_time"].unionByName(dates, allowMissingColumns=True),
        "dim_location": location_dim_upsert(staging, dims["dim_location"]),
        "dim_battalion": extend_lookup_dim(staging.select("battalion"), dims["dim_battalion"], "battalion_id", "battalion_name"),
        "dim_station_area": extend_lookup_dim(staging.select("station_area"), dims["dim_station_area"], "station_id", "station_area"),
        "dim_prime_situation": extend_lookup_dim(staging.select("prime_situation"), dims["dim_prime_situation"],
                                                 "prime_situation_id", "description"),
        "dim_action_taken": extend_lookup_dim(staging.select(F.explode("actions_taken")), dims["dim_action_taken"],
                                              "action_taken_id", "action_description"),
    }


def location_dim_upsert(staging: DataFrame, location_dim: DataFrame) -> DataFrame:
    """The location dimension plus staging addresses it lacks, keyed after
    the current largest key in address order; existing rows unchanged."""
    attrs = location_attributes(staging)
    known = location_dim.where(F.col("address").isNotNull()).select("address").distinct()
    new = attrs.join(known, "address", "left_anti")
    top = location_dim.agg(F.max("location_key")).first()[0] or 0
    ranked = global_row_number(new, "address", "_pos", "bigint")
    added = _decimal_coordinates(ranked.withColumn("location_key", F.col("_pos") + F.lit(int(top))), 10)
    existing = location_dim.select(*[F.col(c).cast(location_dim.schema[c].dataType) for c in LOCATION_COLUMNS])
    return existing.unionByName(added.select(*[F.col(c).cast(location_dim.schema[c].dataType)
                                               for c in LOCATION_COLUMNS]))


def foreign_key_audit(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per fact foreign key: non-null rows and orphans (values with no
    dimension row).  ``dims[fk] = (dimension, key column)``.  The fact is
    first reduced to one row per key value, so a key used by a large share of
    rows never skews the join."""
    parts = []
    for fk, (dim, dim_key) in dims.items():
        per_value = fact.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_v")).agg(
            F.count(F.lit(1)).alias("_n"))
        keys = (dim.select(F.col(dim_key).alias("_v")).where(F.col("_v").isNotNull()).distinct()
                .withColumn("_hit", F.lit(True)))
        joined = per_value.join(keys, "_v", "left")
        parts.append(joined.agg(
            F.lit(fk).alias("foreign_key"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("non_null"),
            F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DECIMAL_RANGE = "decimal_range"

# Declared warehouse rules, by table.
WAREHOUSE_RULES: dict[str, tuple[Rule, ...]] = {
    "location_dim": (
        Rule("location_key", NOT_NULL), Rule("location_key", UNIQUE),
        Rule("address", NOT_NULL), Rule("address", UNIQUE), Rule("address", LENGTH, 200),
        *[Rule(c, LENGTH, 100) for c in ("block", "street", "intersection_dirs", "neighborhood")],
        Rule("supervisor_district", LENGTH, 50), Rule("city", LENGTH, 50), Rule("zip_code", LENGTH, 10),
        Rule("latitude", RANGE, 1000, label=DECIMAL_RANGE), Rule("longitude", RANGE, 1000, label=DECIMAL_RANGE),
    ),
    "incident_fact": (
        Rule("incident_id", NOT_NULL), Rule("incident_id", UNIQUE),
        Rule("units_detail", LENGTH, 100), Rule("call_number", LENGTH, 20),
        Rule("property_loss_amount", RANGE, 1e10, label=DECIMAL_RANGE),
        Rule("acres_burned", RANGE, 1e6, label=DECIMAL_RANGE),
    ),
    "date_dim": (Rule("date_key", NOT_NULL), Rule("date_key", UNIQUE), Rule("day_of_week", LENGTH, 9)),
    "battalion_dim": (
        Rule("battalion_id", NOT_NULL), Rule("battalion_id", UNIQUE),
        Rule("battalion_name", NOT_NULL), Rule("battalion_name", UNIQUE), Rule("battalion_name", LENGTH, 20),
    ),
    "station_area_dim": (
        Rule("station_id", NOT_NULL), Rule("station_id", UNIQUE),
        Rule("station_area", NOT_NULL), Rule("station_area", UNIQUE), Rule("station_area", LENGTH, 20),
    ),
    "situation_dim": (
        Rule("prime_situation_id", NOT_NULL), Rule("prime_situation_id", UNIQUE),
        Rule("description", NOT_NULL), Rule("description", UNIQUE), Rule("description", LENGTH, 200),
    ),
    "action_dim": (
        Rule("action_taken_id", NOT_NULL), Rule("action_taken_id", UNIQUE),
        Rule("action_description", NOT_NULL), Rule("action_description", UNIQUE),
        Rule("action_description", LENGTH, 200),
    ),
}


def constraint_audit(tables: dict[str, DataFrame], rules: dict[str, tuple[Rule, ...]] = WAREHOUSE_RULES) -> DataFrame:
    """Violations of the declared rules in every table, zero included."""
    parts = [audit(tables[name], table_rules, table=name) for name, table_rules in rules.items() if name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- star-schema queries ----------------------------------------------------------

def star_loss_by_battalion_year(fact: DataFrame, battalion_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Fact incidents and exact total loss per battalion name and year.  The
    fact is first reduced per (battalion id, date), then joined to the two
    dimensions."""
    pre = fact.groupBy("battalion_id", "date_time_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("property_loss_amount").alias("_loss"))
    names = battalion_dim.select("battalion_id", "battalion_name")
    years = date_dim.select(F.col("date_key").alias("date_time_key"), "year")
    joined = pre.join(names, "battalion_id", "left").join(years, "date_time_key", "left")
    return joined.groupBy("battalion_name", "year").agg(
        F.sum("_n").cast("bigint").alias("incidents"),
        F.sum("_loss").cast("decimal(26,2)").alias("total_loss"),
    )


def star_neighborhood_loss(fact: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Fact incidents, exact total loss and injuries per neighbourhood of the
    location dimension.  The fact is reduced per location key first, so the
    busiest location is one row in the join."""
    pre = fact.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("property_loss_amount").alias("_loss"),
        F.sum(F.coalesce("civilian_injuries", F.lit(0)) + F.coalesce("firefighter_injuries", F.lit(0))).alias("_inj"))
    hoods = location_dim.select("location_key", "neighborhood")
    joined = pre.join(hoods, "location_key", "left")
    return joined.groupBy("neighborhood").agg(
        F.sum("_n").cast("bigint").alias("incidents"),
        F.sum("_loss").cast("decimal(26,2)").alias("total_loss"),
        F.sum("_inj").cast("bigint").alias("total_injuries"),
    )


# ---- plain-SQL statements (DuckDB dialect) over the warehouse snapshot ---------------------------
# The same results stated in plain SQL, for checking the distributed plans.

LOSS_BY_BATTALION_YEAR_SQL = """
SELECT b.battalion_name, d.year, CAST(count(*) AS BIGINT) AS incidents,
       CAST(sum(f.property_loss_amount) AS DECIMAL(26,2)) AS total_loss
FROM incident_fact f
LEFT JOIN battalion_dim b ON b.battalion_id = f.battalion_id
LEFT JOIN date_dim d ON d.date_key = f.date_time_key
GROUP BY b.battalion_name, d.year
"""

NEIGHBORHOOD_LOSS_SQL = """
SELECT l.neighborhood, CAST(count(*) AS BIGINT) AS incidents,
       CAST(sum(f.property_loss_amount) AS DECIMAL(26,2)) AS total_loss,
       CAST(sum(coalesce(f.civilian_injuries, 0) + coalesce(f.firefighter_injuries, 0)) AS BIGINT) AS total_injuries
FROM incident_fact f LEFT JOIN location_dim l ON l.location_key = f.location_key
GROUP BY l.neighborhood
"""

FOREIGN_KEY_AUDIT_SQL = """
SELECT 'date_time_key' AS foreign_key, CAST(count(f.date_time_key) AS BIGINT) AS non_null,
       CAST(count(f.date_time_key) FILTER (WHERE NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_key = f.date_time_key)) AS BIGINT) AS orphans
FROM incident_fact f
UNION ALL
SELECT 'location_key', CAST(count(f.location_key) AS BIGINT),
       CAST(count(f.location_key) FILTER (WHERE NOT EXISTS (SELECT 1 FROM location_dim d WHERE d.location_key = f.location_key)) AS BIGINT)
FROM incident_fact f
UNION ALL
SELECT 'battalion_id', CAST(count(f.battalion_id) AS BIGINT),
       CAST(count(f.battalion_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM battalion_dim d WHERE d.battalion_id = f.battalion_id)) AS BIGINT)
FROM incident_fact f
UNION ALL
SELECT 'station_id', CAST(count(f.station_id) AS BIGINT),
       CAST(count(f.station_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM station_area_dim d WHERE d.station_id = f.station_id)) AS BIGINT)
FROM incident_fact f
UNION ALL
SELECT 'prime_situation_id', CAST(count(f.prime_situation_id) AS BIGINT),
       CAST(count(f.prime_situation_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM situation_dim d WHERE d.prime_situation_id = f.prime_situation_id)) AS BIGINT)
FROM incident_fact f
UNION ALL
SELECT 'action_taken_id', CAST(count(f.action_taken_id) AS BIGINT),
       CAST(count(f.action_taken_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM action_dim d WHERE d.action_taken_id = f.action_taken_id)) AS BIGINT)
FROM incident_fact f
"""

_WITH_STAGING = f"WITH staging AS ({STAGING_SQL})\n"


def _dense_sql(column: str, id_col: str, name_col: str) -> str:
    return _WITH_STAGING + f"""
SELECT CAST(dense_rank() OVER (ORDER BY {column}) AS INTEGER) AS {id_col}, {column} AS {name_col}
FROM (SELECT DISTINCT {column} FROM staging WHERE {column} IS NOT NULL)"""


DIM_BATTALION_SQL = _dense_sql("battalion", "battalion_id", "battalion_name")
DIM_STATION_AREA_SQL = _dense_sql("station_area", "station_id", "station_area")
DIM_PRIME_SITUATION_SQL = _dense_sql("prime_situation", "prime_situation_id", "description")

DIM_ACTION_SQL = _WITH_STAGING + """
SELECT CAST(dense_rank() OVER (ORDER BY a) AS INTEGER) AS action_taken_id, a AS action_description
FROM (SELECT DISTINCT unnest(actions_taken) AS a FROM staging)"""

DIM_DATE_SQL = _WITH_STAGING + """
SELECT d AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       rpad(dayname(d), 9, ' ') AS day_of_week, CAST(NULL AS INTEGER) AS hour, CAST(NULL AS INTEGER) AS minute
FROM (SELECT DISTINCT CAST(incident_datetime AS DATE) AS d FROM staging WHERE incident_datetime IS NOT NULL)"""

DIM_LOCATION_SQL = _WITH_STAGING + """
SELECT CAST(dense_rank() OVER (ORDER BY address) AS INTEGER) AS location_key, address, block, street,
       intersection_directions AS intersection_dirs, neighborhood_district AS neighborhood,
       supervisor_district, city, zip_code,
       TRY_CAST(round(latitude, 6) AS DECIMAL(9,6)) AS latitude,
       TRY_CAST(round(longitude, 6) AS DECIMAL(9,6)) AS longitude
FROM (SELECT DISTINCT ON (address) * FROM staging WHERE address IS NOT NULL AND address <> ''
      ORDER BY address, incident_number)"""

RESOLVE_DIMENSION_KEYS_SQL = _WITH_STAGING + """
SELECT s.incident_number,
       (SELECT min(location_key) FROM location_dim d WHERE d.address = s.address) AS location_key,
       (SELECT min(battalion_id) FROM battalion_dim d WHERE d.battalion_name = s.battalion) AS battalion_id,
       (SELECT min(station_id) FROM station_area_dim d WHERE d.station_area = s.station_area) AS station_id,
       (SELECT min(prime_situation_id) FROM situation_dim d WHERE d.description = s.prime_situation)
         AS prime_situation_id,
       (SELECT min(action_taken_id) FROM action_dim d WHERE d.action_description = s.actions_taken[1])
         AS action_taken_id
FROM staging s"""

LOCATION_DIM_UPSERT_SQL = _WITH_STAGING + """
, firsts AS (SELECT DISTINCT ON (address) * FROM staging WHERE address IS NOT NULL AND address <> ''
             ORDER BY address, incident_number),
fresh AS (SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM location_dim d WHERE d.address = f.address))
SELECT location_key, address, block, street, intersection_dirs, neighborhood, supervisor_district, city,
       zip_code, latitude, longitude FROM location_dim
UNION ALL
SELECT (SELECT coalesce(max(location_key), 0) FROM location_dim) + row_number() OVER (ORDER BY address),
       address, block, street, intersection_directions, neighborhood_district, supervisor_district, city,
       zip_code, TRY_CAST(round(latitude, 6) AS DECIMAL(10,6)), TRY_CAST(round(longitude, 6) AS DECIMAL(10,6))
FROM fresh"""


def _warehouse_audit_sql() -> str:
    from emberline.plans.quality import audit_sql
    return "\nUNION ALL\n".join(audit_sql(t, rules, with_table=True) for t, rules in WAREHOUSE_RULES.items())


CONSTRAINT_AUDIT_SQL = _warehouse_audit_sql()


_EXISTING_LOOKUP = {
    "location_key": "SELECT min(location_key) FROM location_dim d WHERE d.address = n.address",
    "battalion_id": "SELECT min(battalion_id) FROM battalion_dim d WHERE d.battalion_name = n.battalion",
    "station_id": "SELECT min(station_id) FROM station_area_dim d WHERE d.station_area = n.station_area",
    "prime_situation_id": "SELECT min(prime_situation_id) FROM situation_dim d WHERE d.description = n.prime_situation",
    "action_taken_id": "SELECT min(action_taken_id) FROM action_dim d WHERE d.action_description = n.actions_taken[1]",
}


def _fact_rows_sql(lookup: dict[str, str], key_type: str, count_type: str, loss_type: str) -> str:
    def key(name: str) -> str:
        return f"CAST(({lookup[name]}) AS {key_type}) AS {name}"
    return f"""numbered AS (
  SELECT DISTINCT ON (CAST(incident_number AS BIGINT)) *, CAST(incident_number AS BIGINT) AS incident_id
  FROM staging WHERE regexp_full_match(incident_number, '[0-9]{{1,18}}')
  ORDER BY CAST(incident_number AS BIGINT), src_row),
fresh AS (
  SELECT incident_id, call_number, CAST(incident_datetime AS DATE) AS date_time_key,
         {key("location_key")}, {key("battalion_id")}, {key("station_id")},
         CAST(NULL AS {key_type}) AS call_type_id, {key("prime_situation_id")}, {key("action_taken_id")},
         TRY_CAST(number_units_responding AS {count_type}) AS number_units_responding,
         unit_type AS units_detail,
         TRY_CAST(round(property_loss, 2) AS {loss_type}) AS property_loss_amount,
         TRY_CAST(round(acres_burned, 2) AS DECIMAL(8,2)) AS acres_burned,
         TRY_CAST(civilian_injuries AS {count_type}) AS civilian_injuries,
         TRY_CAST(firefighter_injuries AS {count_type}) AS firefighter_injuries,
         TRY_CAST(civilian_fatalities AS {count_type}) AS civilian_fatalities,
         TRY_CAST(firefighter_fatalities AS {count_type}) AS firefighter_fatalities
  FROM numbered n)"""


FACT_UPSERT_SQL = f"WITH staging AS ({STAGING_WITH_POSITION_SQL}),\n" + _fact_rows_sql(
    _EXISTING_LOOKUP, "BIGINT", "BIGINT", "DECIMAL(16,2)") + """
SELECT * FROM incident_fact f WHERE NOT EXISTS (SELECT 1 FROM fresh n WHERE n.incident_id = f.incident_id)
UNION ALL SELECT * FROM fresh"""

_BUILT_LOOKUP = {
    "location_key": "SELECT k FROM loc d WHERE d.v = n.address",
    "battalion_id": "SELECT k FROM bat d WHERE d.v = n.battalion",
    "station_id": "SELECT k FROM sta d WHERE d.v = n.station_area",
    "prime_situation_id": "SELECT k FROM sit d WHERE d.v = n.prime_situation",
    "action_taken_id": "SELECT k FROM act d WHERE d.v = n.actions_taken[1]",
}


def _built_dim(name: str, expr: str, where: str = "") -> str:
    return (f"{name} AS (SELECT v, dense_rank() OVER (ORDER BY v) AS k FROM "
            f"(SELECT DISTINCT {expr} AS v FROM staging {where}) WHERE v IS NOT NULL)")


WAREHOUSE_FACT_SQL = f"WITH staging AS ({STAGING_WITH_POSITION_SQL}),\n" + ",\n".join([
    _built_dim("loc", "address", "WHERE address <> ''"), _built_dim("bat", "battalion"),
    _built_dim("sta", "station_area"), _built_dim("sit", "prime_situation"),
    _built_dim("act", "unnest(actions_taken)"),
]) + ",\n" + _fact_rows_sql(_BUILT_LOOKUP, "INTEGER", "INTEGER", "DECIMAL(12,2)") + "\nSELECT * FROM fresh"
