"""Hand-worked rows for the incremental warehouse load, the reconciliation of
staging and fact, the ignition causes and the series of repeated incidents."""

from datetime import date, datetime

from emberline.plans import jobs, series, warehouse
from emberline.plans.staging import build_staging
from emberline.sources.feed import as_feed

FACT = ("incident_id long, call_number string, date_time_key date, location_key long, battalion_id long, station_id long, "
        "call_type_id long, prime_situation_id long, action_taken_id long, number_units_responding long, units_detail string, "
        "property_loss_amount decimal(16,2), acres_burned decimal(8,2), civilian_injuries long, firefighter_injuries long, "
        "civilian_fatalities long, firefighter_fatalities long")


def existing_warehouse(spark):
    def rows(values, schema):
        return spark.createDataFrame(values, schema)

    old = {"incident_id": 1, "location_key": 99, "battalion_id": 5}
    kept = {"incident_id": 50, "location_key": 404}
    names = [column.split()[0] for column in FACT.split(", ")]
    return {
        "dim_date_time": rows([(date(2020, 1, 1), 2020, 1, 1, 1, "Wednesday", None, None)],
                              "date_key date, year int, quarter int, month int, day int, day_of_week string, hour int, minute int"),
        "dim_location": rows([(7, "1 A ST") + (None,) * 9], "location_key long, address string, block string, street string, "
                             "intersection_dirs string, neighborhood string, supervisor_district string, city string, zip_code string, "
                             "latitude decimal(10,6), longitude decimal(10,6)"),
        "dim_battalion": rows([(5, "B05")], "battalion_id long, battalion_name string"),
        "dim_station_area": rows([], "station_id long, station_area string"),
        "dim_prime_situation": rows([(3, "fire")], "prime_situation_id long, description string"),
        "dim_action_taken": rows([(2, "vent")], "action_taken_id long, action_description string"),
        "fact_fire_incident": rows([tuple(r.get(n) for n in names) for r in (old, kept)], FACT),
    }


def staged_rows(spark):
    feed = [(1, "1", "1 A ST", "B05", "9", "fire", "vent", "cool", "2020-01-01", "2020-01-01T10:00:00"),
            (2, "2", "0 Z ST", "b05", "10", "Fire", "cool", None, "2020-01-02", "2020-01-02T10:00:00"),
            (3, "3", None, None, None, None, None, None, None, None), (4, "x4", "9 Z ST", "B01", "9", "fire", None, None, None, None)]
    return build_staging(as_feed(spark.createDataFrame(
        feed, "src_row long, incident_number string, address string, battalion string, station_area string, prime_situation string, "
        "action_taken_primary string, action_taken_other string, call_date string, call_time string")), keep_position=True)


def keys(fact):
    return {r.incident_id: (r.date_time_key, r.location_key, r.battalion_id, r.station_id, r.prime_situation_id, r.action_taken_id)
            for r in fact.collect()}


def test_incremental_load_extends_dimensions_and_merges(spark, scratch):
    staged, existing = staged_rows(spark), existing_warehouse(spark)
    jobs.incremental_warehouse_load(staged, existing, scratch)
    loaded = {name: jobs.read_warehouse_table(spark, scratch, name) for name in existing}
    assert {tuple(r) for r in loaded["dim_battalion"].collect()} == {(5, "B05"), (6, "B01"), (7, "b05")}
    assert {tuple(r) for r in loaded["dim_station_area"].collect()} == {(1, "10"), (2, "9")}
    assert {tuple(r) for r in loaded["dim_action_taken"].collect()} == {(2, "vent"), (3, "cool")}
    assert {tuple(r)[:2] for r in loaded["dim_location"].collect()} == {(7, "1 A ST"), (8, "0 Z ST"), (9, "9 Z ST")}
    assert {r.date_key for r in loaded["dim_date_time"].collect()} == {date(2020, 1, 1), date(2020, 1, 2)}
    assert keys(loaded["fact_fire_incident"]) == {
        1: (date(2020, 1, 1), 7, 5, 2, 3, 2), 2: (date(2020, 1, 2), 8, 7, 1, 4, 3), 3: (None,) * 6,
        50: (None, 404, None, None, None, None)}

    jobs.incremental_warehouse_load(staged, loaded, f"{scratch}/again")
    for name, before in loaded.items():
        again = jobs.read_warehouse_table(spark, f"{scratch}/again", name)
        assert sorted(map(str, again.collect())) == sorted(map(str, before.collect()))


def test_reconciliation_names_what_differs(spark):
    existing = existing_warehouse(spark)
    fact = existing["fact_fire_incident"]
    lookups = warehouse.existing_lookups(*[existing[n] for n in (
        "dim_location", "dim_battalion", "dim_station_area", "dim_prime_situation", "dim_action_taken")])
    new = warehouse.incoming_fact_rows(staged_rows(spark), fact, lookups)
    found = {r.incident_id: (r.status, r.changed_columns) for r in warehouse.fact_reconciliation(new, fact).collect()}
    measures = ["number_units_responding", "property_loss_amount", "acres_burned", "civilian_injuries", "firefighter_injuries",
                "civilian_fatalities", "firefighter_fatalities"]
    assert found == {1: ("changed", ["date_time_key", "location_key", "prime_situation_id", "action_taken_id", *measures]),
                     2: ("missing", []), 3: ("missing", []), 50: ("extra", [])}
    merged = warehouse.fact_upsert(staged_rows(spark), fact, lookups)
    assert [tuple(r) for r in warehouse.fact_reconciliation(new, merged).collect()] == [(50, "extra", [])]


def test_series_end_after_a_gap_of_more_than_a_day(spark):
    def at(day, hour, second=0):
        return datetime(2020, 3, day, hour, 0, second)

    times = {"A": [at(7, 12), at(8, 12), at(9, 12), at(10, 12, 1), at(10, 12, 1)], "B": [at(1, 0), at(2, 0, 1)], "a": [at(7, 12)],
             "": [at(1, 0), at(1, 1)], None: [at(1, 0), at(1, 1)], "C": [None, None, at(1, 23), at(2, 1)]}
    rows = spark.createDataFrame([(a, t, 1.5) for a, found in times.items() for t in found],
                                 "address string, incident_datetime timestamp_ntz, property_loss double")
    assert {tuple(r) for r in series.repeat_incident_series(rows).collect()} == {
        ("A", at(7, 12), at(9, 12), 3, 4.5), ("A", at(10, 12, 1), at(10, 12, 1), 2, 3.0), ("C", at(1, 23), at(2, 1), 2, 3.0)}
