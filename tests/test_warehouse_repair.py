"""Hand-worked rows for the repair of a warehouse and the bridge to actions."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from emberline.plans import jobs
from tests.test_incremental_jobs import existing_warehouse, staged_rows


def broken_warehouse(spark):
    tables = existing_warehouse(spark)
    places = [(7, "1 A ST", "37.5"), (3, "1 A ST", "1000"), (4, "1 a ST", None), (5, None, "1"), (6, "", "-999.5")]
    tables["dim_location"] = spark.createDataFrame(places, "location_key long, address string, lat string").select(
        "location_key", "address", *[F.lit(None).cast("string").alias(c) for c in tables["dim_location"].columns[2:9]],
        F.col("lat").cast("decimal(10,6)").alias("latitude"), F.lit(None).cast("decimal(10,6)").alias("longitude"))
    tables["dim_battalion"] = spark.createDataFrame([(5, "B05"), (2, "B05"), (8, "b05")], "battalion_id long, battalion_name string")
    rows = [(1, date(2020, 1, 1), 7, 5, 9, "12.50"), (2, date(1999, 12, 31), 5, 8, None, "10000000000.00"), (3, None, 99, None, 3, None),
            (4, date(1999, 12, 31), 6, 2, None, "-9999999999.99")]
    given = spark.createDataFrame(rows, "incident_id long, date_time_key date, location_key long, battalion_id long, call_type_id long, loss string")
    fact = tables["fact_fire_incident"]
    own = {"property_loss_amount": F.col("loss"), **{c: F.col(c) for c in given.columns if c != "loss"}}
    tables["fact_fire_incident"] = given.select(*[own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fact.schema])
    return tables


def test_repair_merges_members_and_clears_orphans(spark, scratch):
    broken = broken_warehouse(spark)
    jobs.repair_warehouse(broken, scratch)
    fixed = {name: jobs.read_warehouse_table(spark, scratch, name) for name in broken}
    assert {(r.location_key, r.address, r.latitude) for r in fixed["dim_location"].collect()} == {
        (3, "1 A ST", None), (4, "1 a ST", None), (6, "", Decimal("-999.5"))}
    assert {tuple(r) for r in fixed["dim_battalion"].collect()} == {(2, "B05"), (8, "b05")}
    assert {r.date_key: r.day_of_week for r in fixed["dim_date_time"].collect()} == {
        date(2020, 1, 1): "Wednesday", date(1999, 12, 31): "Friday   "}
    assert {(r.incident_id, r.date_time_key, r.location_key, r.battalion_id, r.call_type_id, r.property_loss_amount)
            for r in fixed["fact_fire_incident"].collect()} == {
        (1, date(2020, 1, 1), 3, 2, None, Decimal("12.50")), (2, date(1999, 12, 31), None, 8, None, None),
        (3, None, None, None, None, None), (4, date(1999, 12, 31), 6, 2, None, Decimal("-9999999999.99"))}

    jobs.repair_warehouse(fixed, f"{scratch}/again")
    for name, before in fixed.items():
        again = jobs.read_warehouse_table(spark, f"{scratch}/again", name)
        assert sorted(map(str, again.collect())) == sorted(map(str, before.collect()))


def test_every_action_is_linked(spark, scratch):
    dim = existing_warehouse(spark)["dim_action_taken"]
    for _ in range(2):
        bridge = jobs.load_action_bridge(staged_rows(spark), dim, scratch)
        assert {tuple(r) for r in bridge.collect()} == {(1, 1, 2), (1, 2, 3), (2, 1, 3)}
        dim = jobs.read_warehouse_table(spark, scratch, "dim_action_taken")
        assert {tuple(r) for r in dim.collect()} == {(2, "vent"), (3, "cool")}
