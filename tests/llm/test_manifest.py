from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from emberline.llm.manifest import folded, merkle_paths, proof_hash, row_hash


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """Root, and for each node its siblings from the lowest level up."""
    proofs, own = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(own):
            run = at // 3 * 3
            proofs[leaf] += "".join(n for k, n in enumerate(nodes[run:run + 3], run) if k != at)
        nodes, own = [h(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)], [at // 3 for at in own]
    return nodes[0], proofs


def expected(rows):
    """(source, doc, leaf): root, subroot and proof of each row, worked out one by one."""
    sources = sorted({s for s, *_ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for s in sources}
    trees = [tree([r[2] for r in own[s]]) for s in sources]
    root, upper = tree([t[0] for t in trees])
    return sorted((str(s), str(r[1]), r[2], t[0], root, h(proof + up))
                  for s, t, up in zip(sources, trees, upper) for r, proof in zip(own[s], t[1]))


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 3}, {"a": 4, None: 2}, {"b": 730, "a": 729, "": 1, None: 10, "é": 28, "z": 2188}, {f"s{k}": 1 for k in range(40)}])
def test_paths_equal_a_tree_built_by_hand(spark, sizes):
    rows = [(s, 7 * k % 5000 - 3, h(str(s), str(k))) for s, n in sizes.items() for k in range(n)]
    found = merkle_paths(spark.createDataFrame(rows, "source string, doc long, node string").repartition(5))
    found = found.withColumns({"proof": proof_hash(F.col("path")), "up": folded(F.col("node"), F.col("path")), "other": folded(F.lit("x"), F.col("path"))}).collect()
    assert sorted((str(r.source), str(r.doc), r.node, r.subroot, r.root, r.proof) for r in found) == expected(rows)
    assert all(r.up == r.root != r.other for r in found)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [("a", None, h("1")), ("a", None, h("0")), ("a", 2, h("2")), ("a", 2, h("2")), ("a", 2, h("2")), (None, None, h("3"))]
    found = merkle_paths(spark.createDataFrame(rows, "source string, doc long, node string")).withColumn("proof", proof_hash(F.col("path")))
    assert sorted((str(r.source), str(r.doc), r.node, r.subroot, r.root, r.proof) for r in found.collect()) == expected(rows)
    assert merkle_paths(spark.createDataFrame([], "source string, doc long, node string")).collect() == []


def test_row_hash(spark):
    row = spark.createDataFrame([(12, "é\n", None)], "a int, b string, c string")
    assert row.select(row_hash([F.col("a"), F.col("b"), F.col("c")])).first()[0] == h("2:12", "3:é\n", "-")
