import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from emberline.operators.dedup import keep_first
from emberline.operators.heavy_hitters import frequent_values
from emberline.operators.quantiles import approx_quantiles, exact_quantiles
from emberline.operators.ranking import dense_keys, global_row_number, ordered_running_total
from emberline.operators.scan import grouped_running_sum


def test_dense_keys_match_sorted_order(spark):
    rng = random.Random(3)
    values = [("".join(rng.choice("abcXYZ é") for _ in range(rng.randint(0, 6))),) for _ in range(3000)]
    values += [(None,)] * 5 + [("abc",)] * 400
    df = spark.createDataFrame(values, "v string").repartition(7)
    got = {r["v"]: r["k"] for r in dense_keys(df, "v", "k").collect()}
    distinct = sorted({v for (v,) in values if v is not None}, key=lambda s: s.encode("utf-8"))
    assert got == {v: i + 1 for i, v in enumerate(distinct)}


def test_running_total_matches_cumsum(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"v": rng.permutation(5000).astype("int64"), "w": rng.integers(1, 9, 5000).astype("int64")})
    out = ordered_running_total(spark.createDataFrame(pdf).repartition(9), "v", "w", "rt").toPandas()
    want = pdf.sort_values("v").assign(rt=lambda d: d["w"].cumsum())
    merged = want.merge(out, on=["v", "w"], suffixes=("", "_got"))
    assert len(merged) == 5000 and (merged["rt"] == merged["rt_got"]).all()


def test_row_number_descending_with_ties_broken(spark):
    df = spark.createDataFrame([(n % 7, f"k{n:04d}") for n in range(700)], "c int, name string")
    got = global_row_number(df, [F.desc("c"), F.asc("name")], "rank").orderBy("rank").collect()
    want = sorted([(n % 7, f"k{n:04d}") for n in range(700)], key=lambda t: (-t[0], t[1]))
    assert [(r["c"], r["name"]) for r in got] == want and [r["rank"] for r in got] == list(range(1, 701))


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = np.random.default_rng(9)
    vals = np.concatenate([np.zeros(3000), rng.integers(-50, 10_000, 2001) * 0.25])
    df = spark.createDataFrame(pd.DataFrame({"x": vals})).repartition(6)
    got = {r["quantile"]: r["value"] for r in exact_quantiles(df, "x", [0.0, 0.5, 0.9, 0.99, 1.0]).collect()}
    for q, v in got.items():
        assert abs(v - float(np.quantile(vals, q))) < 1e-9
    empty = exact_quantiles(df.limit(0), "x", [0.5]).first()
    assert empty["value"] is None


def test_approx_quantiles_rank_error(spark):
    vals = np.arange(10_000, dtype="float64")
    df = spark.createDataFrame(pd.DataFrame({"x": vals}))
    for r in approx_quantiles(df, "x", [0.5, 0.9, 0.99]).collect():
        assert abs(r["value"] - r["quantile"] * 10_000) <= 100


def test_frequent_values_bounds(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([np.full(20_000, "hot"), rng.integers(0, 5000, 40_000).astype(str)])
    rng.shuffle(vals)
    df = spark.createDataFrame(pd.DataFrame({"a": vals})).repartition(8)
    k = 200
    est = {r["value"]: r["est"] for r in frequent_values(df, "a", k).collect()}
    true = pd.Series(vals).value_counts()
    n = len(vals)
    assert len(est) <= k and "hot" in est
    for value, e in est.items():
        assert true[value] - n / (k + 1) <= e <= true[value]
    # far fewer counters than distinct values
    few = {r["value"]: r["est"] for r in frequent_values(df, "a", 5, tracked=500).collect()}
    assert "hot" in few and len(few) <= 5
    assert all(abs(e - true[value]) <= 3.5 / 500 * n for value, e in few.items())
    assert frequent_values(df.where("a IS NULL"), "a", 5).count() == 0


def test_grouped_running_sum_blocks(spark):
    rows = [("f1", i, i % 3) for i in range(1, 2001)] + [("f2", i, 1) for i in range(1, 11)]
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    out = grouped_running_sum(df, "g", "pos", "v", "s", inclusive=False, block_size=64).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "pos", "v"]).sort_values(["g", "pos"])
    pdf["s"] = pdf.groupby("g")["v"].cumsum() - pdf["v"]
    merged = pdf.merge(out, on=["g", "pos", "v"], suffixes=("", "_got"))
    assert len(merged) == len(rows) and (merged["s"] == merged["s_got"]).all()


def test_keep_first_independent_of_partitioning(spark):
    rows = [(f"k{i % 50}", i, f"v{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, pos long, v string")
    a = sorted(tuple(r) for r in keep_first(df, "k", "pos").collect())
    b = sorted(tuple(r) for r in keep_first(df.repartition(13).orderBy(F.rand(3)), "k", "pos").collect())
    assert a == b and all(r[1] < 50 for r in a)


def test_dense_keys_do_not_depend_on_partition_counts(spark, data_dir):
    from emberline.plans import catalog
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in catalog.dim_location(spark, f"{data_dir}/sf0.001").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
