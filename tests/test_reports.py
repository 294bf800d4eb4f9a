import datetime as dt

from emberline.plans import quality, report, warehouse
from emberline.plans.staging import build_staging
from emberline.sources.feed import as_feed
from tests.edge_rows import edge_feed


def staging(spark):
    return build_staging(as_feed(edge_feed(spark)))


def empty_fact(spark):
    return spark.createDataFrame([], "incident_id bigint")


def test_summary_metrics_golden(spark):
    rows = report.summary_metrics(staging(spark), empty_fact(spark)).orderBy("position").collect()
    assert [r["metric"] for r in rows] == list(report.SUMMARY_LABELS)
    assert [r["value"] for r in rows] == [
        "6", "0", "6", "N/A", "2024-01-01 to 2024-02-12", "0", "1.67", "$499.75", "33.3%"]


def test_monthly_trend_golden(spark):
    got = {r["month"]: (r["incidents"], r["total_loss"], r["avg_units"])
           for r in report.monthly_trend(staging(spark)).collect()}
    assert got == {dt.datetime(2024, 1, 1): (2, 999.5, 2.0), dt.datetime(2024, 2, 1): (3, 9995.0, 2.0),
                   None: (1, 1000.0, 0.0)}


def test_neighborhood_stats_golden(spark):
    rows = report.neighborhood_stats(staging(spark)).orderBy("rank").collect()
    assert [(r["rank"], r["neighborhood_district"], r["incidents"], round(r["avg_loss"], 2), r["total_injuries"])
            for r in rows] == [(1, "Hill", 3, 3331.67, 0), (2, "Harbor", 2, 499.75, 1)]


def test_band_hour_weekday_and_tops(spark):
    st = staging(spark)
    assert {r[0]: r[1] for r in report.severity_distribution(st).collect()} == {
        "Low": 2, "No losses": 2, "High": 1, "Medium": 1}
    assert [(r["rank"], r["category"], r["count"]) for r in report.top_battalions(st).collect()] == [
        (1, "B01", 3), (2, "B02", 2), (3, None, 1)]
    assert [(r["category"], r["count"]) for r in report.top_districts(st).collect()] == [
        ("06", 3), ("03", 2), (None, 1)]
    assert {r[0]: r[1] for r in report.hourly_pattern(st).collect()} == {0: 1, 8: 2, 12: 1, 23: 1, None: 1}
    assert {r[0]: r[1] for r in report.weekday_pattern(st).collect()} == {
        "Monday   ": 2, "Wednesday": 2, "Tuesday  ": 1, None: 1}
    shares = {r["severity_level"]: r["pct"] for r in report.severity_share(st).collect()}
    assert abs(sum(shares.values()) - 100.0) < 1e-9


def test_profile_golden(spark):
    prof = {r["column_name"]: r for r in report.column_profile(staging(spark)).collect()}
    assert len(prof) == 25 and prof["incident_number"]["position"] == 1
    assert (prof["address"]["null_count"], prof["address"]["distinct_count"]) == (0, 6)
    assert (prof["actions_taken"]["null_count"], prof["actions_taken"]["distinct_count"]) == (0, 4)
    assert (prof["battalion"]["null_count"], prof["battalion"]["distinct_count"]) == (1, 2)
    assert (prof["intersection_directions"]["null_count"], prof["intersection_directions"]["distinct_count"]) == (4, 1)
    assert prof["battalion"]["null_pct"] == 16.67
    approx = {r["column_name"]: r["approx_distinct"] for r in report.approx_column_profile(staging(spark)).collect()}
    assert approx["address"] == 6 and approx["actions_taken"] == 4


def test_response_metrics_median_interpolates(spark):
    r = report.response_metrics(staging(spark)).first()
    assert r["median_loss"] == 499.75
    assert abs(r["avg_units"] - 10 / 6) < 1e-12
    assert abs(r["injury_rate"] - 2 / 6) < 1e-12


def test_dates_density_and_busiest_neighborhoods(spark):
    rows = spark.sql("""
        SELECT * FROM VALUES
            (TIMESTAMP_NTZ '2020-03-01 23:59:59', 'Mission', 2L, 999.75D, 1L, 0L),
            (TIMESTAMP_NTZ '2019-12-31 00:00:00', 'Mission', 2L, 0D, 0L, 2L),
            (TIMESTAMP_NTZ '2020-01-05 10:00:00', 'Bayview', 2L, 1000D, 0L, 0L),
            (CAST(NULL AS TIMESTAMP_NTZ), 'Sunset', 3L, 1999D, 0L, 1L),
            (CAST(NULL AS TIMESTAMP_NTZ), NULL, 3L, 1000D, 5L, 5L)
        AS t(incident_datetime, neighborhood_district, number_units_responding, property_loss,
             civilian_injuries, firefighter_injuries)""")
    assert [tuple(map(str, r)) for r in report.date_range(rows).collect()] == [("2019-12-31", "2020-03-01")]
    assert sorted(map(tuple, report.units_loss_density(rows).collect())) == [(2, 0, 2), (2, 1, 1), (3, 1, 2)]
    busiest = report.top_neighborhoods(rows, 2).orderBy("rank").collect()
    assert [(r["rank"], r["neighborhood_district"], r["incidents"], r["avg_loss"], r["total_injuries"]) for r in busiest] == [
        (1, "Mission", 2, 499.875, 3), (2, "Bayview", 1, 1000.0, 0)]


def test_key_audit_counts_and_conflicts(spark):
    fact = spark.createDataFrame([(1, 7), (1, None), (9, 8), (9, 7), (None, None)], "location_key long, station_id long")
    places = spark.createDataFrame([(1,), (1,), (2,), (None,)], "location_key long")
    stations = spark.createDataFrame([(7,), (8,)], "station_id long")
    found = warehouse.foreign_key_audit(fact, {
        "location_key": (places, "location_key"), "station_id": (stations, "station_id")})
    assert sorted(map(tuple, found.collect())) == [("location_key", 4, 2), ("station_id", 3, 0)]

    assert tuple(quality.reconcile_counts(fact, stations).first()) == (5, 2, 3, 2.5)
    assert tuple(quality.reconcile_counts(fact, stations.limit(0)).first()) == (5, 0, 5, None)

    rows = spark.createDataFrame(
        [("1 A ST", "94103", None), ("1 A ST", "94103", "3"), ("2 B ST", None, None), ("2 B ST", None, None),
         ("", "1", None), ("", "2", None), (None, "1", None), (None, "2", None)],
        "address string, zip_code string, supervisor_district string").selectExpr(
        "*", "'SF' AS city", "'Mission' AS neighborhood_district", "0D AS latitude", "0D AS longitude")
    assert [tuple(r) for r in quality.location_attribute_conflicts(rows).collect()] == [("1 A ST", 2, 2)]


def test_empty_staging_metrics(spark):
    st = staging(spark).limit(0)
    r = report.response_metrics(st).first()
    assert (r["avg_units"], r["median_loss"], r["injury_rate"]) == (None, None, None)
    values = [x["value"] for x in report.summary_metrics(st, empty_fact(spark)).orderBy("position").collect()]
    assert values == ["0", "0", "0", "N/A", "N/A", "0", "N/A", "N/A", "N/A"]
    prof = report.column_profile(st).collect()
    assert all(p["null_pct"] == 0.0 for p in prof)


def test_feed_checks(spark):
    feed = edge_feed(spark)
    la = quality.load_audit(feed).first()
    assert tuple(la) == (8, 1, 1, 6)
    dk = quality.duplicate_key_count(feed).first()
    assert tuple(dk) == (1, 1)
    detail = quality.duplicate_key_detail(feed).collect()
    assert [(d["incident_number"], d["copies"], d["first_src_row"], d["last_src_row"], d["conflicting"])
            for d in detail] == [("101", 2, 0, 2, True)]
    firsts = {r["incident_number"]: (r["src_row"], r["copies"]) for r in quality.first_copies(feed).collect()}
    assert firsts["101"] == (0, 2) and sum(c for _, c in firsts.values()) == 7


def test_approximate_reports_meet_their_bounds(spark, data_dir):
    from pyspark.sql import functions as F
    from emberline.plans import catalog
    folder = f"{data_dir}/sf0.01"
    st = catalog.staging(spark, folder, ("address", "property_loss"))
    n = st.count()
    counts = {r["address"]: r["n"] for r in st.where("address IS NOT NULL AND address <> ''")
              .groupBy("address").agg(F.count(F.lit(1)).alias("n")).collect()}
    tenth = sorted(counts.values(), reverse=True)[9]
    approx = catalog.approx_top_addresses(spark, folder).orderBy("rank").collect()
    assert len(approx) == 10 and [r["rank"] for r in approx] == list(range(1, 11))
    for r in approx:
        assert abs(r["est_incidents"] - counts[r["address"]]) <= 0.001 * n
    must = {a for a, c in counts.items() if c > tenth + 0.002 * n}
    assert must <= {r["address"] for r in approx}
    losses = sorted(r[0] for r in st.select("property_loss").collect())
    for r in catalog.approx_loss_quantiles(spark, folder).collect():
        positions = [i + 1 for i, v in enumerate(losses) if v == r["loss"]]
        assert positions and min(abs(p - r["quantile"] * n) for p in positions) <= 0.01 * n


def test_approx_profile_within_five_percent(spark, data_dir):
    from emberline.plans import catalog
    folder = f"{data_dir}/sf0.01"
    exact = {r["column_name"]: r for r in catalog.column_profile(spark, folder).collect()}
    approx = {r["column_name"]: r for r in catalog.approx_column_profile(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert a["position"] == e["position"] and a["null_count"] == e["null_count"]
        if e["distinct_count"] <= 1:
            assert a["approx_distinct"] == e["distinct_count"]
        else:
            assert abs(a["approx_distinct"] - e["distinct_count"]) <= 0.05 * e["distinct_count"]
