import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberline.functions import (
    coerce_count, coerce_double, collect_actions, null_if_token, parse_timestamp, point_coordinates,
    split_address,
)
from emberline.functions.report import format_decimal, severity_band, weekday_name
from emberline.functions.timestamps import parse_timestamps


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2024-01-02", dt.datetime(2024, 1, 2)),
    ("2024-01-02T03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("2024-01-02 03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("2024-01-02T03:04:05Z", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("2024/01/02", dt.datetime(2024, 1, 2)),
    ("01/02/2024", dt.datetime(2024, 1, 2)),
    ("01/02/2024 12:00:00 AM", dt.datetime(2024, 1, 2, 0, 0, 0)),
    ("01/02/2024 12:30:00 PM", dt.datetime(2024, 1, 2, 12, 30, 0)),
    ("01/02/2024 01:30:00 PM", dt.datetime(2024, 1, 2, 13, 30, 0)),
    ("2024/01/02 23:00:00", dt.datetime(2024, 1, 2, 23, 0, 0)),
    ("2019-02-30", None), ("2020-01-01 24:00:00", None), ("2020-01-01T23:61:00", None),
    ("2020-01-01T23:01:60", None), ("2020-13-01", None), ("31/12/2020", None), ("TBD", None),
    ("bad", None), ("12:00:00", None), ("2024-01-02 03:04:05 PM", None), (None, None),
    ("2024-03-10T02:30:00", dt.datetime(2024, 3, 10, 2, 30, 0)),
])
def test_parse_timestamp(spark, text, expected):
    assert one(spark, parse_timestamp, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("NA", None), ("", None), ("#N/A N/A", None), ("-1.#QNAN", None), (" NA", " NA"), ("na", "na"),
    ("NONE", "NONE"), (" ", " "), ("x", "x"), (None, None),
])
def test_null_tokens(spark, text, expected):
    assert one(spark, null_if_token, text) == expected


@pytest.mark.parametrize("text,loss,count", [
    ("1000.", 1000.0, 1000), (".5", 0.5, 0), ("1e3", 1000.0, 1000), (" 3 ", 3.0, 3), ("2.9", 2.9, 2),
    ("-1.7", -1.7, -1), ("1,500", 0.0, 0), ("$500", 0.0, 0), ("inf", 0.0, 0), ("1d", 0.0, 0),
    ("0x3", 0.0, 0), ("NaN", 0.0, 0), (None, 0.0, 0), ("2.5E4", 25000.0, 25000), ("-5", -5.0, -5),
])
def test_measures(spark, text, loss, count):
    assert one(spark, coerce_double, text) == loss
    assert one(spark, coerce_count, text) == count


@pytest.mark.parametrize("text,expected", [
    ("POINT (-122.41 37.77)", (-122.41, 37.77)), ("POINT(-122.5 37.7)", (-122.5, 37.7)),
    ("POINT (-122.3 37.8 9)", (-122.3, 37.8)), ("(1 2", (1.0, 2.0)), ("POINT EMPTY", (0.0, 0.0)),
    ("POINT (-122.4 x)", (0.0, 0.0)), ("POINT (nan nan)", (0.0, 0.0)), ("POINT (inf 1)", (0.0, 0.0)),
    ("POINT (-122.4,37.7)", (0.0, 0.0)), (None, (0.0, 0.0)), ("POINT ( 1e1  -2.5 )", (10.0, -2.5)),
])
def test_point_coordinates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    lon, lat = point_coordinates(F.col("v"))
    r = df.select(lon.alias("lon"), lat.alias("lat")).first()
    assert (r["lon"], r["lat"]) == expected


@pytest.mark.parametrize("text,expected", [
    ("100 MAIN ST", ("100 MAIN ST", "100", "MAIN ST", None)),
    ("OAK ST / 5TH AVE", ("OAK ST / 5TH AVE", "", "OAK ST / 5TH AVE", "INTERSEC")),
    ("100 1/2 ELM ST", ("100 1/2 ELM ST", "", "100 1/2 ELM ST", "INTERSEC")),
    ("12A PINE ST", ("12A PINE ST", "", "12A PINE ST", None)),
    ("500", ("500", "", "500", None)), ("500 ", ("500 ", "500", "", None)),
    (None, ("", "", "", None)), ("١٢ ELM ST", ("١٢ ELM ST", "", "١٢ ELM ST", None)),
    (" 12 ELM", (" 12 ELM", "", " 12 ELM", None)),
])
def test_split_address(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    parts = split_address(F.col("v"))
    r = df.select(*[parts[c].alias(c) for c in ("address", "block", "street", "intersection_directions")]).first()
    assert tuple(r) == expected


def test_collect_actions(spark):
    df = spark.createDataFrame([("A", " ", "\t"), (None, "B ", "B "), (None, None, None), (" ", "C", "")],
                               "a string, b string, c string")
    got = [r["x"] for r in df.select(collect_actions(F.col("a"), F.col("b"), F.col("c")).alias("x")).collect()]
    assert got == [["A"], ["B ", "B "], [], ["C"]]


def test_severity_weekday_and_format(spark):
    df = spark.createDataFrame([(0.0,), (-5.0,), (999.99,), (1000.0,), (9999.0,), (10000.0,)], "v double")
    assert [r[0] for r in df.select(severity_band(F.col("v"))).collect()] == [
        "No losses", "Low", "Low", "Medium", "Medium", "High"]
    d = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5),), (dt.datetime(2024, 1, 3),)], "v timestamp_ntz")
    assert [r[0] for r in d.select(weekday_name(F.col("v"))).collect()] == ["Monday   ", "Wednesday"]
    f = spark.createDataFrame([(0.125,), (None,), (1.0 / 3,)], "v double")
    assert [r[0] for r in f.select(format_decimal(F.col("v"), 2, prefix="$")).collect()] == ["$0.13", "N/A", "$0.33"]


def test_wall_clock_values_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10T02:30:00",), ("03/10/2024 02:30:00 AM",)], "v string")
        rows = df.select(parse_timestamp(F.col("v")).alias("t")).select(
            "t", F.hour("t").alias("h"), weekday_name(F.col("t")).alias("w")).collect()
        assert [(r["t"], r["h"], r["w"]) for r in rows] == [(dt.datetime(2024, 3, 10, 2, 30), 2, "Sunday   ")] * 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_timestamps_take_their_parts_by_place(spark, capsys):
    texts = spark.createDataFrame([("2016-02-29T07:08:09Z",), ("02/29/2016 12:08:09 am",), ("2016/02/29 12:08:09PM",), ("2016/02/29 13:08:09 PM",)], "t string")
    parsed = parse_timestamps(texts, {"at": "t"})
    assert [str(r["at"]) for r in parsed.collect()] == ["2016-02-29 07:08:09", "2016-02-29 00:08:09", "2016-02-29 12:08:09", "None"]
    parsed.explain()
    assert "regexp_extract" not in capsys.readouterr().out
