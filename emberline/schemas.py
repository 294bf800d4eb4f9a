"""Names, tokens and table layouts shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Texts that mean "no value" in the incident export: the empty string plus the
# 18 sentinel spellings a spreadsheet or pandas export writes for a missing cell.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Original CSV headers and the working column names they map to (exact,
# case-sensitive match), in the order the export documents them.
HEADER_MAP: dict[str, str] = {
    "Incident Number": "incident_number",
    "Call Number": "call_number",
    "Incident Date": "call_date",
    "Alarm DtTm": "call_time",
    "Address": "address",
    "City": "city",
    "zipcode": "zip_code",
    "Battalion": "battalion",
    "Station Area": "station_area",
    "Supervisor District": "supervisor_district",
    "neighborhood_district": "neighborhood_district",
    "point": "geo_point",
    "Primary Situation": "prime_situation",
    "Action Taken Primary": "action_taken_primary",
    "Action Taken Secondary": "action_taken_secondary",
    "Action Taken Other": "action_taken_other",
    "First Unit On Scene": "unit_type",
    "Suppression Units": "number_units_responding",
    "Estimated Property Loss": "property_loss",
    "Acres Burned": "acres_burned",
    "Civilian Injuries": "civilian_injuries",
    "Firefighter Injuries": "firefighter_injuries",
    "Civilian Fatalities": "civilian_fatalities",
    "Fire Fatalities": "firefighter_fatalities",
}

# Raw feed columns, all text, in export order (src_row is the file position).
FEED_TEXT_COLUMNS: tuple[str, ...] = (
    "incident_number", "call_number", "call_date", "call_time", "address", "city",
    "zip_code", "battalion", "station_area", "supervisor_district",
    "neighborhood_district", "geo_point", "prime_situation", "action_taken_primary",
    "action_taken_secondary", "action_taken_other", "unit_type",
    "number_units_responding", "property_loss", "acres_burned", "civilian_injuries",
    "firefighter_injuries", "civilian_fatalities", "firefighter_fatalities",
    "ignition_cause", "ignition_factor_primary", "ignition_factor_secondary",
)

FEED_SCHEMA = T.StructType(
    [T.StructField("src_row", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in FEED_TEXT_COLUMNS]
)

ACTION_COLUMNS: tuple[str, ...] = (
    "action_taken_primary", "action_taken_secondary", "action_taken_other",
)
DOUBLE_MEASURES: tuple[str, ...] = ("property_loss", "acres_burned")
COUNT_MEASURES: tuple[str, ...] = (
    "number_units_responding", "civilian_injuries", "firefighter_injuries",
    "civilian_fatalities", "firefighter_fatalities",
)

# Staging layout: 25 columns in this order.
STAGING_SCHEMA = T.StructType([
    T.StructField("incident_number", T.StringType(), False),
    T.StructField("call_number", T.StringType(), True),
    T.StructField("incident_datetime", T.TimestampNTZType(), True),
    T.StructField("address", T.StringType(), True),
    T.StructField("block", T.StringType(), True),
    T.StructField("street", T.StringType(), True),
    T.StructField("intersection_directions", T.StringType(), True),
    T.StructField("battalion", T.StringType(), True),
    T.StructField("station_area", T.StringType(), True),
    T.StructField("prime_situation", T.StringType(), True),
    T.StructField("actions_taken", T.ArrayType(T.StringType(), True), False),
    T.StructField("neighborhood_district", T.StringType(), True),
    T.StructField("supervisor_district", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("zip_code", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("number_units_responding", T.LongType(), False),
    T.StructField("unit_type", T.StringType(), True),
    T.StructField("property_loss", T.DoubleType(), False),
    T.StructField("acres_burned", T.DoubleType(), False),
    T.StructField("civilian_injuries", T.LongType(), False),
    T.StructField("firefighter_injuries", T.LongType(), False),
    T.StructField("civilian_fatalities", T.LongType(), False),
    T.StructField("firefighter_fatalities", T.LongType(), False),
])
STAGING_COLUMNS: tuple[str, ...] = tuple(f.name for f in STAGING_SCHEMA.fields)

# The staging table as a reset declares it: with columns for the parts of the
# incident time and the call type, which loads leave out.
DECLARED_STAGING_SCHEMA = T.StructType([
    field for known in STAGING_SCHEMA.fields for field in (known, *{
        "incident_datetime": (T.StructField("call_date", T.DateType()), T.StructField("call_time", T.StringType())),
        "station_area": (T.StructField("call_type", T.StringType()),),
    }.get(known.name, ()))])

# Staging text columns copied from the feed after token nulling.
PASSTHROUGH_TEXT: tuple[str, ...] = (
    "call_number", "battalion", "station_area", "prime_situation",
    "neighborhood_district", "supervisor_district", "city", "zip_code", "unit_type",
)

# Star-schema tables as the warehouse build writes them.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date_time": T.StructType([
        T.StructField("date_key", T.DateType()), T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()), T.StructField("day_of_week", T.StringType()),
        T.StructField("hour", T.IntegerType()), T.StructField("minute", T.IntegerType()),
    ]),
    "dim_battalion": T.StructType([T.StructField("battalion_id", T.IntegerType()),
                                   T.StructField("battalion_name", T.StringType())]),
    "dim_station_area": T.StructType([T.StructField("station_id", T.IntegerType()),
                                      T.StructField("station_area", T.StringType())]),
    "dim_call_type": T.StructType([T.StructField("call_type_id", T.IntegerType()),
                                   T.StructField("call_type", T.StringType())]),
    "dim_prime_situation": T.StructType([T.StructField("prime_situation_id", T.IntegerType()),
                                         T.StructField("description", T.StringType())]),
    "dim_location": T.StructType([
        T.StructField("location_key", T.IntegerType()), T.StructField("address", T.StringType()),
        T.StructField("block", T.StringType()), T.StructField("street", T.StringType()),
        T.StructField("intersection_dirs", T.StringType()), T.StructField("neighborhood", T.StringType()),
        T.StructField("supervisor_district", T.StringType()), T.StructField("city", T.StringType()),
        T.StructField("zip_code", T.StringType()), T.StructField("latitude", T.DecimalType(9, 6)),
        T.StructField("longitude", T.DecimalType(9, 6)),
    ]),
    "dim_action_taken": T.StructType([T.StructField("action_taken_id", T.IntegerType()),
                                      T.StructField("action_description", T.StringType())]),
    "fact_fire_incident": T.StructType([
        T.StructField("incident_id", T.LongType()), T.StructField("call_number", T.StringType()),
        T.StructField("date_time_key", T.DateType()),
        *[T.StructField(k, T.IntegerType()) for k in ("location_key", "battalion_id", "station_id",
                                                      "call_type_id", "prime_situation_id", "action_taken_id",
                                                      "number_units_responding")],
        T.StructField("units_detail", T.StringType()),
        T.StructField("property_loss_amount", T.DecimalType(12, 2)),
        T.StructField("acres_burned", T.DecimalType(8, 2)),
        *[T.StructField(k, T.IntegerType()) for k in ("civilian_injuries", "firefighter_injuries",
                                                      "civilian_fatalities", "firefighter_fatalities")],
    ]),
}
