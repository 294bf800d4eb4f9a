from pyspark.sql import functions as F

from emberline.plans import jobs
from emberline.plans.staging import build_staging
from emberline.schemas import DECLARED_STAGING_SCHEMA, WAREHOUSE_SCHEMAS
from emberline.sources import tables
from emberline.sources.feed import as_feed
from tests.edge_rows import edge_feed


def test_reset_publishes_empty_tables(spark, scratch):
    jobs.reset_warehouse(spark, scratch, namespace="fire")
    staging = jobs.read_staging(spark, scratch, namespace="fire")
    assert staging.count() == 0 and staging.columns == DECLARED_STAGING_SCHEMA.names
    for name, schema in WAREHOUSE_SCHEMAS.items():
        t = jobs.read_warehouse_table(spark, scratch, name, namespace="fire")
        assert t.count() == 0 and t.columns == schema.names


def test_refresh_publishes_after_write_and_reruns_cleanly(spark, scratch):
    feed = edge_feed(spark)
    first = jobs.full_refresh(feed.where(F.col("src_row") < 3), scratch)
    assert first.rows == 2
    # a stopped run: files in a run folder that was never published
    table = tables.table_dir(scratch, None, jobs.STAGING_TABLE)
    build_staging(as_feed(feed)).limit(1).write.parquet(f"{table}/runs/{tables.new_run_id()}")
    assert jobs.read_staging(spark, scratch).count() == 2
    result = jobs.full_refresh(feed, scratch)
    again = jobs.full_refresh(feed, scratch)
    assert result.rows == again.rows == 6 and result.absent_columns == again.absent_columns
    assert sorted(tuple(r) for r in jobs.read_staging(spark, scratch).collect()) == sorted(
        tuple(r) for r in build_staging(as_feed(feed)).collect())


def test_key_rule_failure_blocks_publishing(spark, scratch):
    feed = edge_feed(spark)
    jobs.full_refresh(feed, scratch)
    bad = build_staging(as_feed(feed)).unionByName(build_staging(as_feed(feed)))
    try:
        jobs.publish_staging(bad, scratch)
    except jobs.PublishBlocked:
        pass
    else:
        raise AssertionError("duplicate keys were published")
    assert jobs.read_staging(spark, scratch).count() == 6


def test_merge_keeps_existing_rows(spark):
    feed = edge_feed(spark)
    existing = build_staging(as_feed(feed.where(F.col("src_row") < 2)))
    merged = jobs.merge_staging(existing, feed.where(F.col("src_row") >= 2))
    twice = jobs.merge_staging(merged, feed.where(F.col("src_row") >= 2))
    full = build_staging(as_feed(feed))
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in full.collect())
    assert twice.count() == merged.count()


def test_upsert_writes_only_new_incidents(spark, scratch):
    def row(position, number, city):
        return (position, number, "2020-01-01", city)

    def feed(*rows):
        return spark.createDataFrame(rows, "src_row long, incident_number string, call_date string, city string")

    def published():
        return sorted((r["incident_number"], r["city"]) for r in jobs.read_staging(spark, scratch).collect())

    jobs.full_refresh(feed(row(0, "1", "old"), row(1, "2", "kept")), scratch)
    batch = feed(row(2, "1", "changed"), row(3, "3", "first"), row(4, "3", "second"), row(5, None, "no key"))
    table = tables.table_dir(scratch, None, jobs.STAGING_TABLE)
    before = tables.published_paths(spark, table)
    result = jobs.staging_upsert(batch, scratch)
    assert result.rows == 1 and spark.read.parquet(result.path).count() == 1
    assert tables.published_paths(spark, table) == [*before, result.path]
    expected = [("1", "old"), ("2", "kept"), ("3", "first")]
    assert published() == expected
    assert jobs.staging_upsert(batch, scratch).rows == 0 and published() == expected
    # a full load replaces all folders
    jobs.full_refresh(batch, scratch)
    assert published() == [("1", "changed"), ("3", "first")]


def test_report_bundle_reads_back_equal(spark, data_dir, scratch):
    from emberline.plans import catalog, report
    folder = f"{data_dir}/sf0.001"
    staging = catalog.staging(spark, folder)
    datasets = report.chart_tables(staging)
    index = jobs.save_report(datasets, f"{scratch}/charts").collect()
    assert sorted(r["dataset"] for r in index) == sorted(datasets)
    for r in index:
        back = spark.read.parquet(r["path"])
        assert back.count() == r["rows"]
        def rows(df):
            return sorted((tuple(x) for x in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))
        assert rows(back) == rows(datasets[r["dataset"]])
    # the published record points readers at the same folders
    for r in index:
        assert tables.published_paths(spark, f"{scratch}/charts/{r['dataset']}") == [r["path"]]


def test_run_full_refresh_from_a_location(spark, data_dir, scratch):
    result = jobs.run_full_refresh(spark, f"{data_dir}/sf0.001/incident_feed.parquet", scratch, namespace="daily",
                                   max_rows=500)
    staged = jobs.read_staging(spark, scratch, namespace="daily")
    assert staged.count() == result.rows and 0 < result.rows <= 500
