"""Repair of a star schema that was loaded without constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.plans.warehouse import FACT_COLUMNS, dim_date

#: Key and member column of each dimension whose members must be unique.
MEMBERS = {
    "dim_location": ("location_key", "address"),
    "dim_battalion": ("battalion_id", "battalion_name"),
    "dim_station_area": ("station_id", "station_area"),
    "dim_prime_situation": ("prime_situation_id", "description"),
    "dim_action_taken": ("action_taken_id", "action_description"),
}
#: Declared bounds of coordinates and of the property loss.
COORDINATE_BOUND, LOSS_BOUND = 1000, 10 ** 10


def _within(column: str, bound: int):
    return F.when(F.abs(F.col(column)) < bound, F.col(column))


def remaining_keys(dim: DataFrame, key: str, member: str) -> DataFrame:
    """(key, remaining): for every dimension row that has a member, the smallest
    key that holds the same member."""
    least = dim.where(F.col(member).isNotNull()).groupBy(member).agg(F.min(key).alias("remaining"))
    return dim.select(key, member).join(least, member).select(key, "remaining")


def repaired_dimensions(fact: DataFrame, dims: dict[str, DataFrame], remaining: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions with one row per member, coordinates within their bounds,
    and the dates that only the fact knew."""
    repaired = {name: dims[name].join(remaining[name].where(F.col(key) == F.col("remaining")), key, "left_semi")
                .select(*dims[name].columns) for name, (key, _) in MEMBERS.items()}
    repaired["dim_location"] = repaired["dim_location"].withColumns(
        {c: _within(c, COORDINATE_BOUND) for c in ("latitude", "longitude")})
    dates = dim_date(fact.select(F.col("date_time_key").cast("timestamp_ntz").alias("incident_datetime")))
    missing = dates.join(dims["dim_date_time"].select("date_key"), "date_key", "left_anti")
    return repaired | {"dim_date_time": dims["dim_date_time"].unionByName(missing, allowMissingColumns=True)}


def repaired_fact(fact: DataFrame, remaining: dict[str, DataFrame]) -> DataFrame:
    """The fact with every key pointing to a remaining dimension row, or null
    where there is none; one row per row."""
    for name, (key, _) in MEMBERS.items():
        fact = fact.join(remaining[name], key, "left").withColumn(key, F.col("remaining")).drop("remaining")
    return fact.withColumns({"call_type_id": F.lit(None).cast(fact.schema["call_type_id"].dataType),
                             "property_loss_amount": _within("property_loss_amount", LOSS_BOUND)}).select(*FACT_COLUMNS)
