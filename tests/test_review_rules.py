"""Hand-worked rows for value rules, key lookups, merges and work folders."""

import pytest
from pyspark.sql import functions as F

from emberline.functions.geo import coerce_coordinate
from emberline.functions.address import split_address
from emberline.functions.timestamps import parse_timestamp
from emberline.operators.joins import attach_key, mark_listed, unique_lookup
from emberline.plans import catalog, jobs, quality
from emberline.sources.csv_files import read_csv_feed
from emberline.sources.feed import as_feed


def test_a_line_break_or_an_infinite_number_is_not_a_value(spark):
    rows = spark.createDataFrame([("2020-01-02\n", "12\n MAIN ST", "1e999"), ("2020-01-02", "12 MAIN ST", "-37.5")], "t string, a string, n string")
    found = rows.select(parse_timestamp(F.col("t")).cast("string"), split_address(F.col("a"))["block"], coerce_coordinate(F.col("n"))).collect()
    assert [tuple(r) for r in found] == [(None, "", 0.0), ("2020-01-02 00:00:00", "12", -37.5)]


def test_empty_and_null_values_get_no_key(spark):
    dim = spark.createDataFrame([(7, ""), (9, "A"), (3, "A"), (4, None)], "id long, address string")
    rows = spark.createDataFrame([("A",), ("",), (None,), ("B",)], "at string")
    found = attach_key(rows, unique_lookup(dim, "address", "id"), "at", "address", "id").collect()
    assert {r["at"]: r["id"] for r in found} == {"A": 3, "": None, None: None, "B": None}


def test_rows_with_a_listed_key_are_all_marked_and_hardly_any_other(spark):
    rows = spark.range(20_000).select("id").union(spark.createDataFrame([(None,)], "id long"))
    keys = spark.range(0, 20_000, 4).select(F.col("id").alias("key")).union(spark.createDataFrame([(None,), (0,)], "key long"))
    found = mark_listed(rows, "id", keys).collect()
    assert len(found) == 20_001 and all(r._listed for r in found if r.id is not None and r.id % 4 == 0)
    assert sum(r._listed for r in found) <= 5_050 and [r._listed for r in found if r.id is None] == [False]
    assert not mark_listed(rows, "id", keys.limit(0)).where("_listed").count()


def test_inputs_have_work_folders_of_their_own(spark):
    folders = {catalog.work_dir(spark, path) for path in ("/d/x-1", "/d/x_1", "/d/x.1", "/e" * 60 + "/x", "/f" * 60 + "/x")}
    assert len(folders) == 5 and catalog.work_dir(spark, "/d/x-1/") in folders


def test_a_merge_is_published_only_if_its_key_holds(spark, scratch):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert jobs.publish_merged(good, scratch, "t", "k").count() == 2
    with pytest.raises(jobs.PublishBlocked):
        jobs.publish_merged(good.union(good.limit(1)), scratch, "t", "k")
    assert jobs.tables.read_published(spark, f"{scratch}/t").count() == 2


def test_files_with_another_column_order_are_refused(spark, scratch):
    spark.createDataFrame([("1", "SF", "A ST")], ["Incident Number", "City", "Address"]).coalesce(1).write.option("header", True).csv(f"{scratch}/csv/a")
    spark.createDataFrame([("2", "B ST", "LA")], ["Incident Number", "Address", "City"]).coalesce(1).write.option("header", True).csv(f"{scratch}/csv/b")
    assert read_csv_feed(spark, f"{scratch}/csv/a").feed.rows.first()["city"] == "SF"
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_feed(spark, f"{scratch}/csv/*").feed.rows.collect()


def test_address_variants(spark):
    addresses = ["1 É ST", "1 É st ", "1 E ST", "2 B ST", "2 B ST", "2 b st", "3 C ST", "3 C ST", "", None, " 3 C ST"]
    found = quality.address_variants(spark.createDataFrame([(a,) for a in addresses], "address string")).collect()
    assert {r.normalised_address: (r.variants, r.incidents, r.addresses) for r in found} == {
        "1 é st": (2, 2, ["1 É st ", "1 É ST"]), "2 b st": (2, 3, ["2 B ST", "2 b st"])}


def test_response_intervals(spark):
    feed = [(1, "10", "B1", "2020-01-01T10:00:00"), (2, "10", "B2", "2020-01-01T11:00:00"), (3, "11", "B1", "2020-01-01T10:00:00"),
            (4, "12", None, "bad"), (5, "13", "B1", "2020-01-01T23:59:00"), (6, None, "B1", "2020-01-01T10:00:00")]
    units = [("10", "2020-01-01T10:06:30"), ("10", "2020-01-01T10:03:30"), ("10", "2020-01-01T09:00:00"), ("11", None),
             ("13", "01/02/2020 12:01:00 AM"), ("13", "01/02/2020 12:01:00 AM"), ("12", "2020-01-01T10:00:00"), ("99", "2020-01-01T10:00:00")]
    rows = spark.createDataFrame(feed, "src_row long, incident_number string, battalion string, call_time string")
    found = quality.response_intervals(as_feed(rows), spark.createDataFrame(units, "incident_number string, arrival_time string"))
    assert {tuple(r) for r in found.collect()} == {("B1", 3, 2, 2.75, 2.75), (None, 1, 0, None, None)}
