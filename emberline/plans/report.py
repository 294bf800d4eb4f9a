"""Summary reports over the staging table.

Every report is a lazy aggregation of staging: partial aggregates are
computed on each task and merged after one shuffle of the (small) grouped
rows, so a very frequent group never concentrates raw rows on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.functions.report import (
    format_decimal, format_metric_value, month_start, severity_band, weekday_name,
)
from emberline.operators.dedup import duplicate_counts
from emberline.operators.heavy_hitters import frequent_values
from emberline.operators.profile import approx_column_profile as _approx_profile
from emberline.operators.profile import column_profile as _profile
from emberline.operators.quantiles import approx_quantiles, exact_quantiles
from emberline.operators.ranking import global_row_number, top_k
from emberline.plans.staging import STAGING_SQL as _STAGING



def _injuries() -> Column:
    return F.col("civilian_injuries") + F.col("firefighter_injuries")


UNITS_LOSS_BIN_WIDTH = 1000.0


def _named_rows(staging: DataFrame) -> DataFrame:
    return staging.where(F.col("address").isNotNull() & (F.col("address") != ""))


def monthly_trend(staging: DataFrame) -> DataFrame:
    """Per month of the incident time (null times form one group): incidents,
    total property loss and mean responding units, oldest first."""
    return (
        staging.groupBy(month_start(F.col("incident_datetime")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.sum("property_loss").alias("total_loss"),
            F.avg("number_units_responding").alias("avg_units"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def _neighborhood_groups(staging: DataFrame) -> DataFrame:
    return (
        staging.where(F.col("neighborhood_district").isNotNull())
        .groupBy("neighborhood_district")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.avg("property_loss").alias("avg_loss"),
            F.sum(_injuries()).alias("total_injuries"),
        )
    )


def _neighborhood_order() -> list[Column]:
    return [F.desc("incidents"), F.asc("neighborhood_district")]


def neighborhood_stats(staging: DataFrame) -> DataFrame:
    """Per non-null neighbourhood: incidents, mean loss and total injuries,
    ranked busiest first (ties by name)."""
    ranked = global_row_number(_neighborhood_groups(staging), _neighborhood_order(), "rank")
    return ranked.select("rank", "neighborhood_district", "incidents", "avg_loss", "total_injuries")


def top_neighborhoods(staging: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest neighbourhoods, for the bar chart."""
    return top_k(_neighborhood_groups(staging), k, _neighborhood_order())


def severity_distribution(staging: DataFrame) -> DataFrame:
    """Incidents per property-loss severity band, largest first."""
    return (
        staging.groupBy(severity_band(F.col("property_loss")).alias("severity_level"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("severity_level"))
    )


def severity_share(staging: DataFrame) -> DataFrame:
    """Each band's count and its percentage of all incidents (pie chart)."""
    bands = severity_distribution(staging)
    # at most four band rows: the total over them is a bounded window
    total = F.sum("count").over(Window.partitionBy())
    return bands.select("severity_level", "count", (F.col("count") * 100.0 / total).alias("pct"))


def hourly_pattern(staging: DataFrame) -> DataFrame:
    """Incidents per hour of day (0-23); null times form one group."""
    return (
        staging.groupBy(F.hour("incident_datetime").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.asc_nulls_last("hour"))
    )


def weekday_pattern(staging: DataFrame) -> DataFrame:
    """Incidents per English day name (padded to 9), busiest first."""
    return (
        staging.groupBy(weekday_name(F.col("incident_datetime")).alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.desc("incidents"), F.asc_nulls_last("day_of_week"))
    )


def _top_categories(staging: DataFrame, column: str, k: int) -> DataFrame:
    groups = staging.groupBy(F.col(column).alias("category")).agg(F.count(F.lit(1)).alias("count"))
    return top_k(groups, k, [F.desc("count"), F.asc_nulls_last("category")])


def top_battalions(staging: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent battalions; a missing battalion is a category."""
    return _top_categories(staging, "battalion", k)


def top_districts(staging: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent supervisor districts; null is a category."""
    return _top_categories(staging, "supervisor_district", k)


def units_loss_density(staging: DataFrame, bin_width: float = UNITS_LOSS_BIN_WIDTH) -> DataFrame:
    """Incidents per (responding units, loss bin): the scatter plot's content
    at a size bounded by the number of occupied cells, not by the rows."""
    return (
        staging.groupBy(
            F.col("number_units_responding").alias("units"),
            F.floor(F.col("property_loss") / F.lit(bin_width)).cast("bigint").alias("loss_bin"),
        )
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def date_range(staging: DataFrame) -> DataFrame:
    """Earliest and latest incident date (nulls ignored)."""
    return staging.agg(
        F.min("incident_datetime").cast("date").alias("date_min"),
        F.max("incident_datetime").cast("date").alias("date_max"),
    )


def _injury_flag() -> Column:
    return F.when((F.col("civilian_injuries") > 0) | (F.col("firefighter_injuries") > 0), 1).otherwise(0)


def response_metrics(staging: DataFrame) -> DataFrame:
    """Mean responding units, exact interpolated median loss and the share of
    incidents with any civilian or firefighter injury (fatalities excluded)."""
    means = staging.agg(
        F.avg("number_units_responding").alias("avg_units"),
        F.avg(_injury_flag()).alias("injury_rate"),
    )
    median = exact_quantiles(staging, "property_loss", [0.5]).select(F.col("value").alias("median_loss"))
    # two one-row results stacked and folded into one row (no join needed)
    stacked = means.select("avg_units", F.lit(None).cast("double").alias("median_loss"), "injury_rate").unionByName(
        median.select(F.lit(None).cast("double").alias("avg_units"), "median_loss",
                      F.lit(None).cast("double").alias("injury_rate"))
    )
    return stacked.agg(
        F.max("avg_units").alias("avg_units"),
        F.max("median_loss").alias("median_loss"),
        F.max("injury_rate").alias("injury_rate"),
    )


SUMMARY_LABELS = (
    "Count staging", "Count fact", "Difference (stg - fact)", "Ratio staging/fact", "Date range",
    "Duplicate incident_id count", "Average units per incident", "Median loss per incident",
    "Injury rate in incidents",
)


def summary_metrics(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """The nine labelled report metrics, as formatted text in a fixed order."""
    stats = staging.agg(
        F.count(F.lit(1)).alias("staging_rows"),
        F.min("incident_datetime").cast("date").alias("date_min"),
        F.max("incident_datetime").cast("date").alias("date_max"),
        F.avg("number_units_responding").alias("avg_units"),
        F.avg(_injury_flag()).alias("injury_rate"),
    )
    fact_rows = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    dups = duplicate_counts(staging.select("incident_number"), "incident_number").select("duplicate_keys")
    median = exact_quantiles(staging, "property_loss", [0.5]).select(F.col("value").alias("median_loss"))
    parts = [stats, fact_rows, dups, median]
    names = ["staging_rows", "date_min", "date_max", "avg_units", "injury_rate", "fact_rows",
             "duplicate_keys", "median_loss"]
    types = {"staging_rows": "bigint", "date_min": "date", "date_max": "date", "avg_units": "double",
             "injury_rate": "double", "fact_rows": "bigint", "duplicate_keys": "bigint",
             "median_loss": "double"}
    stacked = None
    for part in parts:
        row = part.select(*[
            (F.col(n) if n in part.columns else F.lit(None)).cast(types[n]).alias(n) for n in names
        ])
        stacked = row if stacked is None else stacked.unionByName(row)
    one = stacked.agg(*[F.max(n).alias(n) for n in names])
    s, f = F.col("staging_rows"), F.col("fact_rows")
    ratio = F.when(f != 0, s / f)
    dr = F.when(F.col("date_min").isNotNull(), F.concat(
        F.date_format("date_min", "yyyy-MM-dd"), F.lit(" to "), F.date_format("date_max", "yyyy-MM-dd")))
    values = [
        format_metric_value(s), format_metric_value(f), format_metric_value(s - f),
        format_decimal(ratio, 2), F.coalesce(dr, F.lit("N/A")),
        format_metric_value(F.col("duplicate_keys")), format_decimal(F.col("avg_units"), 2),
        format_decimal(F.col("median_loss"), 2, prefix="$"),
        format_decimal(F.col("injury_rate") * 100, 1, suffix="%"),
    ]
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("metric"), v.alias("value"))
        for i, (label, v) in enumerate(zip(SUMMARY_LABELS, values))
    ])
    return one.select(F.inline(entries))


def column_profile(staging: DataFrame) -> DataFrame:
    """Null count, null percentage and exact distinct count per column."""
    return _profile(staging)


def approx_column_profile(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Column profile with HyperLogLog++ distinct estimates."""
    return _approx_profile(staging, rsd)


def approx_loss_quantiles(staging: DataFrame, quantiles=(0.5, 0.9, 0.99),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate loss quantiles, rank error at most n / ``accuracy``."""
    out = approx_quantiles(staging, "property_loss", quantiles, accuracy)
    return out.select("quantile", F.col("value").alias("loss"))


def neighborhood_monthly_trend(staging: DataFrame) -> DataFrame:
    """Incidents and total loss per (neighbourhood, month)."""
    return (
        staging.where(F.col("neighborhood_district").isNotNull())
        .groupBy("neighborhood_district", month_start(F.col("incident_datetime")).alias("month"))
        .agg(F.count(F.lit(1)).alias("incidents"), F.sum("property_loss").alias("total_loss"))
    )


def battalion_severity(staging: DataFrame) -> DataFrame:
    """Incidents per (battalion, severity band); null battalion is a group."""
    return (
        staging.groupBy("battalion", severity_band(F.col("property_loss")).alias("severity_level"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def location_incident_history(staging: DataFrame) -> DataFrame:
    """Per address: incidents, first and last incident time, total loss and
    injuries.  The aggregation combines map-side, so the busiest address
    costs one partial row per task."""
    return (
        _named_rows(staging).groupBy("address")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.min("incident_datetime").alias("first_incident"),
            F.max("incident_datetime").alias("last_incident"),
            F.sum("property_loss").alias("total_loss"),
            F.sum(_injuries()).alias("total_injuries"),
        )
    )


def top_addresses(staging: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most incidents (ties by address)."""
    groups = _named_rows(staging).groupBy("address").agg(F.count(F.lit(1)).alias("incidents"))
    return top_k(groups, k, [F.desc("incidents"), F.asc("address")])


def approx_top_addresses(staging: DataFrame, k: int = 10, counters: int = 10_000) -> DataFrame:
    """Approximately the ``k`` busiest addresses with bounded memory.  With
    10,000 counters a count is off by less than 0.04% of the rows."""
    hitters = frequent_values(_named_rows(staging), "address", k, counters)
    ranked = top_k(hitters, k, [F.desc("est"), F.asc("value")])
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), F.col("value").alias("address"),
        F.col("est").cast("bigint").alias("est_incidents"),
    )


def validation_tables(staging: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """Every table of the validation report, by dataset name."""
    return {
        "summary": summary_metrics(staging, fact),
        "column_profile": column_profile(staging),
        "top_battalions": top_battalions(staging),
        "top_districts": top_districts(staging),
        "monthly_trend": monthly_trend(staging),
        "neighborhood_stats": neighborhood_stats(staging),
        "severity_distribution": severity_distribution(staging),
        "hourly_pattern": hourly_pattern(staging),
        "weekday_pattern": weekday_pattern(staging),
        "response_metrics": response_metrics(staging),
    }


def chart_tables(staging: DataFrame) -> dict[str, DataFrame]:
    """The data behind the six report charts, by dataset name."""
    return {
        "monthly_line": monthly_trend(staging),
        "top_neighborhoods_bars": top_neighborhoods(staging),
        "severity_pie": severity_share(staging),
        "units_loss_scatter": units_loss_density(staging),
        "hourly_bars": hourly_pattern(staging),
        "weekday_bars": weekday_pattern(staging),
    }


REPORT_INDEX_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
])


# ---- plain-SQL statements (DuckDB dialect) ---------------------------------------------------
# Each report stated in plain SQL over the staging statement, for checking the
# distributed plans.



_WITH = f"WITH staging AS ({_STAGING})\n"

MONTHLY_TREND_SQL = _WITH + """
SELECT CAST(date_trunc('month', incident_datetime) AS TIMESTAMP) AS month, count(*) AS incidents,
       sum(property_loss) AS total_loss, avg(number_units_responding) AS avg_units
FROM staging GROUP BY 1"""

SEVERITY_SQL = """CASE WHEN property_loss = 0 THEN 'No losses' WHEN property_loss < 1000 THEN 'Low'
                       WHEN property_loss < 10000 THEN 'Medium' ELSE 'High' END"""

SEVERITY_DISTRIBUTION_SQL = _WITH + f"""
SELECT {SEVERITY_SQL} AS severity_level, count(*) AS count FROM staging GROUP BY 1"""

SEVERITY_SHARE_SQL = _WITH + f"""
SELECT {SEVERITY_SQL} AS severity_level, count(*) AS count,
       100.0 * count(*) / (SELECT count(*) FROM staging) AS pct
FROM staging GROUP BY 1"""

HOURLY_PATTERN_SQL = _WITH + """
SELECT CAST(hour(incident_datetime) AS INTEGER) AS hour, count(*) AS incidents FROM staging GROUP BY 1"""

WEEKDAY_PATTERN_SQL = _WITH + """
SELECT rpad(dayname(incident_datetime), 9, ' ') AS day_of_week, count(*) AS incidents FROM staging GROUP BY 1"""


def _top_sql(column: str, k: int) -> str:
    return _WITH + f"""
SELECT CAST(rank AS INTEGER) AS rank, category, count FROM (
  SELECT {column} AS category, count(*) AS count,
         row_number() OVER (ORDER BY count(*) DESC, {column} ASC NULLS LAST) AS rank
  FROM staging GROUP BY {column}) WHERE rank <= {k}"""


TOP_BATTALIONS_SQL = _top_sql("battalion", 5)
TOP_DISTRICTS_SQL = _top_sql("supervisor_district", 5)

_NEIGHBORHOODS = """
  SELECT neighborhood_district, count(*) AS incidents, avg(property_loss) AS avg_loss,
         sum(civilian_injuries + firefighter_injuries) AS total_injuries,
         row_number() OVER (ORDER BY count(*) DESC, neighborhood_district ASC) AS rank
  FROM staging WHERE neighborhood_district IS NOT NULL GROUP BY neighborhood_district"""

NEIGHBORHOOD_STATS_SQL = _WITH + f"""
SELECT CAST(rank AS INTEGER) AS rank, neighborhood_district, incidents, avg_loss,
       CAST(total_injuries AS BIGINT) AS total_injuries FROM ({_NEIGHBORHOODS})"""

TOP_NEIGHBORHOODS_SQL = NEIGHBORHOOD_STATS_SQL + " WHERE rank <= 10"

UNITS_LOSS_DENSITY_SQL = _WITH + """
SELECT number_units_responding AS units, CAST(floor(property_loss / 1000.0) AS BIGINT) AS loss_bin,
       count(*) AS incidents
FROM staging GROUP BY 1, 2"""

DATE_RANGE_SQL = _WITH + """
SELECT CAST(min(incident_datetime) AS DATE) AS date_min, CAST(max(incident_datetime) AS DATE) AS date_max
FROM staging"""

RESPONSE_METRICS_SQL = _WITH + """
SELECT avg(number_units_responding) AS avg_units, quantile_cont(property_loss, 0.5) AS median_loss,
       avg(CASE WHEN civilian_injuries > 0 OR firefighter_injuries > 0 THEN 1 ELSE 0 END) AS injury_rate
FROM staging"""

NEIGHBORHOOD_MONTHLY_TREND_SQL = _WITH + """
SELECT neighborhood_district, CAST(date_trunc('month', incident_datetime) AS TIMESTAMP) AS month,
       count(*) AS incidents, sum(property_loss) AS total_loss
FROM staging WHERE neighborhood_district IS NOT NULL GROUP BY 1, 2"""

BATTALION_SEVERITY_SQL = _WITH + f"""
SELECT battalion, {SEVERITY_SQL} AS severity_level, count(*) AS incidents FROM staging GROUP BY 1, 2"""

LOCATION_INCIDENT_HISTORY_SQL = _WITH + """
SELECT address, count(*) AS incidents, min(incident_datetime) AS first_incident,
       max(incident_datetime) AS last_incident, sum(property_loss) AS total_loss,
       CAST(sum(civilian_injuries + firefighter_injuries) AS BIGINT) AS total_injuries
FROM staging WHERE address IS NOT NULL AND address <> '' GROUP BY address"""

TOP_ADDRESSES_SQL = _WITH + """
SELECT CAST(rank AS INTEGER) AS rank, address, incidents FROM (
  SELECT address, count(*) AS incidents, row_number() OVER (ORDER BY count(*) DESC, address ASC) AS rank
  FROM staging WHERE address IS NOT NULL AND address <> '' GROUP BY address) WHERE rank <= 10"""

SUMMARY_METRICS_SQL = _WITH + """
, stats AS (
  SELECT (SELECT count(*) FROM staging) AS s, (SELECT count(*) FROM incident_fact) AS f,
         (SELECT CAST(min(incident_datetime) AS DATE) FROM staging) AS dmin,
         (SELECT CAST(max(incident_datetime) AS DATE) FROM staging) AS dmax,
         (SELECT count(*) FROM (SELECT incident_number FROM staging GROUP BY 1 HAVING count(*) > 1)) AS dups,
         (SELECT avg(number_units_responding) FROM staging) AS units,
         (SELECT quantile_cont(property_loss, 0.5) FROM staging) AS median,
         (SELECT avg(CASE WHEN civilian_injuries > 0 OR firefighter_injuries > 0 THEN 1.0 ELSE 0.0 END)
          FROM staging) AS rate)
SELECT 1 AS position, 'Count staging' AS metric, CAST(s AS VARCHAR) AS value FROM stats
UNION ALL SELECT 2, 'Count fact', CAST(f AS VARCHAR) FROM stats
UNION ALL SELECT 3, 'Difference (stg - fact)', CAST(s - f AS VARCHAR) FROM stats
UNION ALL SELECT 4, 'Ratio staging/fact', CASE WHEN f = 0 THEN 'N/A' ELSE printf('%.2f', s / f) END FROM stats
UNION ALL SELECT 5, 'Date range', CASE WHEN dmin IS NULL THEN 'N/A'
                                  ELSE strftime(dmin, '%Y-%m-%d') || ' to ' || strftime(dmax, '%Y-%m-%d') END FROM stats
UNION ALL SELECT 6, 'Duplicate incident_id count', CAST(dups AS VARCHAR) FROM stats
UNION ALL SELECT 7, 'Average units per incident', coalesce(printf('%.2f', units), 'N/A') FROM stats
UNION ALL SELECT 8, 'Median loss per incident', coalesce('$' || printf('%.2f', median), 'N/A') FROM stats
UNION ALL SELECT 9, 'Injury rate in incidents', coalesce(printf('%.1f', rate * 100) || '%', 'N/A') FROM stats"""

_PROFILE_COLUMNS = ("incident_number", "call_number", "incident_datetime", "address", "block", "street",
                    "intersection_directions", "battalion", "station_area", "prime_situation", "actions_taken",
                    "neighborhood_district", "supervisor_district", "city", "zip_code", "latitude", "longitude",
                    "number_units_responding", "unit_type", "property_loss", "acres_burned", "civilian_injuries",
                    "firefighter_injuries", "civilian_fatalities", "firefighter_fatalities")

COLUMN_PROFILE_SQL = _WITH + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {i + 1} AS position,
       count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) END AS null_pct,
       count(DISTINCT {c}) AS distinct_count
FROM staging"""
    for i, c in enumerate(_PROFILE_COLUMNS))


# ---- further rollups ------------------------------------------------------------------

def yearly_summary(staging: DataFrame) -> DataFrame:
    """Per calendar year of the incident time (null times form one group):
    incidents, total loss, mean responding units, injuries and fatalities."""
    return staging.groupBy(F.year("incident_datetime").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("property_loss").alias("total_loss"),
        F.avg("number_units_responding").alias("avg_units"),
        F.sum(_injuries()).alias("total_injuries"),
        F.sum(F.col("civilian_fatalities") + F.col("firefighter_fatalities")).alias("total_fatalities"),
    )


def station_area_workload(staging: DataFrame) -> DataFrame:
    """Per station area (exact text; null is a group): incidents, total loss
    and mean responding units, ranked busiest first (ties by area, null
    last)."""
    groups = staging.groupBy("station_area").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("property_loss").alias("total_loss"),
        F.avg("number_units_responding").alias("avg_units"),
    )
    ranked = global_row_number(groups, [F.desc("incidents"), F.asc_nulls_last("station_area")], "rank")
    return ranked.select("rank", "station_area", "incidents", "total_loss", "avg_units")


YEARLY_SUMMARY_SQL = _WITH + """
SELECT CAST(year(incident_datetime) AS INTEGER) AS year, count(*) AS incidents, sum(property_loss) AS total_loss,
       avg(number_units_responding) AS avg_units,
       CAST(sum(civilian_injuries + firefighter_injuries) AS BIGINT) AS total_injuries,
       CAST(sum(civilian_fatalities + firefighter_fatalities) AS BIGINT) AS total_fatalities
FROM staging GROUP BY 1"""

STATION_AREA_WORKLOAD_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, station_area ASC NULLS LAST) AS INTEGER) AS rank,
       station_area, count(*) AS incidents, sum(property_loss) AS total_loss,
       avg(number_units_responding) AS avg_units
FROM staging GROUP BY station_area"""
