import datetime as dt

from pyspark.sql import functions as F

from emberline.plans.staging import build_staging, clean_survivors
from emberline.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from emberline.sources.feed import as_feed
from tests.edge_rows import edge_feed


def staged(spark, **kw):
    return {r["incident_number"]: r for r in build_staging(as_feed(edge_feed(spark)), **kw).collect()}


def test_staging_layout(spark):
    df = build_staging(as_feed(edge_feed(spark)))
    assert tuple(df.columns) == STAGING_COLUMNS
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in STAGING_SCHEMA.fields]


def test_edge_rows_golden(spark):
    rows = staged(spark)
    assert sorted(rows) == ["101", "102", "103", "104", "105", "106"]
    expect = {
        "101": (dt.datetime(2024, 1, 1, 8, 15, 30), "100", "MAIN ST", None, -122.41, 37.77,
                ["Extinguish", "Investigate"], 0.0, 2),
        "102": (dt.datetime(2024, 1, 31, 0, 10, 5), "", "OAK ST / 5TH AVE", "INTERSEC", -122.5, 37.7,
                ["Ventilate"], 999.5, 2),
        "103": (None, "", "12A PINE ST", None, 0.0, 0.0, [], 1000.0, 0),
        "104": (dt.datetime(2024, 2, 6, 23, 59, 59), "", "", None, 0.0, 0.0, ["Rescue", "Rescue", "Salvage"],
                10000.0, 4),
        "105": (dt.datetime(2024, 2, 7, 8, 0, 0), "", "100 1/2 ELM ST", "INTERSEC", 0.0, 0.0, [], -5.0, -1),
        "106": (dt.datetime(2024, 2, 12, 12, 0, 0), "", "500", None, -122.3, 37.8, [], 0.0, 3),
    }
    for key, (ts, block, street, flag, lon, lat, actions, loss, units) in expect.items():
        r = rows[key]
        assert r["incident_datetime"] == ts, key
        assert (r["block"], r["street"], r["intersection_directions"]) == (block, street, flag), key
        assert (r["longitude"], r["latitude"]) == (lon, lat), key
        assert r["actions_taken"] == actions, key
        assert (r["property_loss"], r["number_units_responding"]) == (loss, units), key


def test_first_copy_wins_whole(spark):
    r = staged(spark)["101"]
    assert r["address"] == "100 MAIN ST" and r["battalion"] == "B01"


def test_missing_key_tokens_dropped_and_text_tokens_nulled(spark):
    rows = staged(spark)
    assert "N/A" not in rows
    assert rows["103"]["battalion"] is None and rows["103"]["supervisor_district"] is None
    assert rows["104"]["address"] == "" and rows["104"]["civilian_injuries"] == 0


def test_sample_load_keeps_only_first_rows(spark):
    assert sorted(staged(spark, max_rows=4)) == ["101", "102"]


def test_partitioning_does_not_change_result(spark):
    feed = edge_feed(spark)
    a = build_staging(as_feed(feed)).orderBy("incident_number").collect()
    b = build_staging(as_feed(feed.repartition(5).orderBy(F.rand(7)))).orderBy("incident_number").collect()
    assert a == b


def test_missing_source_columns_fall_back(spark):
    feed = edge_feed(spark).drop("geo_point", "address", "call_time", "property_loss",
                                 "action_taken_primary", "action_taken_secondary", "action_taken_other")
    f = as_feed(feed)
    assert "geo_point" in f.absent and "address" in f.absent
    rows = {r["incident_number"]: r for r in build_staging(f).collect()}
    r = rows["101"]
    assert r["latitude"] is None and r["longitude"] is None
    assert r["address"] is None and r["block"] is None and r["street"] is None
    assert r["incident_datetime"] == dt.datetime(2024, 1, 1)
    assert r["property_loss"] == 0.0 and r["actions_taken"] == []


def test_separate_coordinates_are_coerced(spark):
    feed = edge_feed(spark).drop("geo_point").withColumn(
        "latitude", F.when(F.col("src_row") == 0, F.lit(" 37.5 ")).otherwise(F.lit("x"))
    ).withColumn("longitude", F.lit("-122.25"))
    rows = {r["incident_number"]: r for r in build_staging(as_feed(feed)).collect()}
    assert (rows["101"]["latitude"], rows["101"]["longitude"]) == (37.5, -122.25)
    assert (rows["102"]["latitude"], rows["102"]["longitude"]) == (0.0, -122.25)


def test_rows_with_one_copy_each_are_cleaned_in_place(spark, data_dir, capsys):
    feed = as_feed(spark.read.parquet(f"{data_dir}/sf0.001/incident_feed.parquet"))
    clean_survivors(feed).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan.replace("FileScan", "Scan") and "Exchange" not in plan and "Sort" not in plan
