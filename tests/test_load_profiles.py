"""Profiles stored load by load describe the table as it stood after each."""

import pytest
from pyspark.sql import functions as F

from emberline.plans import jobs, load_profiles
from emberline.sources import tables


def test_stored_profiles_add_up(spark, scratch):
    rows = spark.createDataFrame(
        [("a", str(i % 700), None if i % 10 else 0.0, ["x"]) for i in range(2000)] +
        [("c", str(i), -0.0, None) for i in range(3000)], "load string, name string, loss double, actions array<string>")
    loads = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "load string")
    whole = load_profiles.profile_history(load_profiles.load_profiles(rows, "load", loads))
    found = {(r.load, r.column_name): (r.total_rows, r.null_count, r.approx_distinct) for r in whole.collect()}
    assert len(found) == 9
    assert found["a", "loss"] == found["b", "loss"] == (2000, 1800, 1) and found["c", "loss"] == (5000, 1800, 1)
    assert found["b", "actions"] == (2000, 0, 1) and found["c", "actions"] == (5000, 3000, 1)
    assert found["a", "name"][2] == pytest.approx(700, rel=0.05) and found["c", "name"][2] == pytest.approx(3000, rel=0.05)

    table = tables.table_dir(scratch, None, "load_profiles")
    for _ in range(2):
        for load in ("a", "b", "c"):  # each step is given the rows of one load only
            own = load_profiles.load_profiles(rows.where(F.col("load") == load), "load", loads.where(F.col("load") == load))
            history = load_profiles.record_profiles(own, table, first=load == "a")
        assert {(r.load, r.column_name): (r.total_rows, r.null_count, r.approx_distinct) for r in history.collect()} == found


def test_csv_files_are_loads(spark, scratch):
    files = {"a.csv": ["Incident Number,City", "1,X", "2,N/A"], "b.csv": ["Incident Number,City", "2,Y"], "c.csv": ["City,Incident Number", "Z,3"]}
    lines = spark.createDataFrame([(name, i, line) for name, text in files.items() for i, line in enumerate(text, 1)],
                                  "file_name string, line_number long, line string")
    found = {(r.load, r.column_name): (r.total_rows, r.null_count, r.approx_distinct)
             for r in jobs.profile_csv_loads(lines, scratch, first=True).collect()}
    assert len(found) == 75
    assert [found[name, "city"] for name in files] == [(2, 1, 1), (2, 1, 1), (3, 1, 2)]
    assert found["a.csv", "call_number"] == (2, 2, 0)


def test_profiles_are_stored_by_many_tasks(spark, scratch):
    loads = spark.createDataFrame([(str(i),) for i in range(40)], "load string")
    rows = loads.withColumn("name", F.col("load"))
    table = tables.table_dir(scratch, None, "load_profiles")
    history = load_profiles.record_profiles(load_profiles.load_profiles(rows, "load", loads).repartition(4), table, first=True)
    assert history.count() == 40 and len(tables.read_published(spark, table).inputFiles()) == 4
