"""Physical plans: the staging build stays in the JVM, reads only the
columns a report needs, pushes the key test into the scan and combines
map-side before its shuffle; hot keys do not change results."""

import io
import contextlib

import pandas as pd
from pyspark.sql import functions as F

from emberline.plans import catalog, report
from emberline.plans.staging import build_staging
from emberline.plans.warehouse import dim_location
from emberline.sources.feed import as_feed
from emberline.schemas import FEED_TEXT_COLUMNS


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_plan_is_jvm_only_and_pruned(spark, data_dir):
    plan = plan_text(catalog.monthly_trend(spark, f"{data_dir}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert read_schema == ("ReadSchema: struct<src_row:bigint,incident_number:string,call_date:string,"
                           "call_time:string,number_units_responding:string,property_loss:string>")
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "IsNotNull(incident_number)" in pushed


def test_dedup_combines_before_its_shuffle(spark, data_dir):
    plan = plan_text(catalog.staging(spark, f"{data_dir}/sf0.001"))
    tree = plan.split("\n\n")[0]
    exchange_at = tree.index("Exchange")
    # a partial aggregate sits below (after, in the printed tree) the first exchange
    assert "Aggregate" in tree[exchange_at:]
    assert "partial_min_by" in plan


def _skewed_feed(spark, n=3000):
    # invented rows: one incident number and one address hold a third of the rows
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append({
            "src_row": i, "incident_number": "900" if hot else f"{i:06d}",
            "call_date": "2024-01-02", "call_time": f"2024-01-02T{i % 24:02d}:00:00",
            "address": "1 HOT ST" if hot or i % 3 == 1 else f"{i} ELM ST", "property_loss": str(i % 7 * 250),
            "number_units_responding": str(i % 5),
        })
    pdf = pd.DataFrame(rows)
    for c in FEED_TEXT_COLUMNS:
        if c not in pdf:
            pdf[c] = None
    schema = "src_row bigint, " + ", ".join(f"{c} string" for c in FEED_TEXT_COLUMNS)
    return spark.createDataFrame(pdf[["src_row", *FEED_TEXT_COLUMNS]], schema).repartition(8)


def test_hot_keys_give_exact_results(spark):
    feed = _skewed_feed(spark)
    staging = build_staging(as_feed(feed))
    rows = staging.toPandas()
    assert len(rows) == 2001 and (rows["incident_number"] == "900").sum() == 1
    hot = rows[rows["incident_number"] == "900"].iloc[0]
    assert hot["address"] == "1 HOT ST" and hot["incident_datetime"].hour == 0
    history = {r["address"]: r for r in report.location_incident_history(staging).collect()}
    want = rows[rows["address"] == "1 HOT ST"]
    assert history["1 HOT ST"]["incidents"] == len(want)
    assert history["1 HOT ST"]["total_loss"] == want["property_loss"].sum()
    keys = {r["address"]: r["location_key"] for r in dim_location(staging).collect()}
    assert sorted(keys.values()) == list(range(1, len(keys) + 1))
    assert keys == {a: i + 1 for i, a in enumerate(sorted(keys, key=lambda s: s.encode()))}
    top = report.top_addresses(staging).first()
    assert (top["address"], top["incidents"]) == ("1 HOT ST", len(want))
    approx = report.approx_top_addresses(staging).first()
    assert approx["address"] == "1 HOT ST" and abs(approx["est_incidents"] - len(want)) <= 0.001 * len(rows) + 1
    median = report.response_metrics(staging).first()["median_loss"]
    assert median == rows["property_loss"].median()
    assert staging.where(F.col("incident_number") == "900").count() == 1
