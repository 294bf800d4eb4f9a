import numpy as np

from emberline.llm.neighbours import nearest_neighbours
from emberline.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<float>, score string, id int"


def made_up_rows(count=3000, size=16):
    """Clustered vectors with ties, copies and unusable rows."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, size))
    vectors = (centres[rng.integers(0, 40, count)] + 0.4 * rng.standard_normal((count, size))).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(vectors)]
    odd = [[0.0] * size, None, [None] * size, [float("nan")] * size, [float("inf")] * size, []]
    return rows + [(10_000 + 50 * i, v, "x", 0) for i, v in enumerate(odd)] + [(None, [1.0] * size, "x", 0)], vectors


def test_recall_against_brute_force(spark):
    rows, vectors = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, len(vectors), 50):
        cosine = unit @ unit[query]
        cosine[query] = -2
        own = sorted((r for r in found if r.query == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and query not in [r.id for r in own]
        assert np.allclose([r.score for r in own], cosine[[r.id for r in own]], atol=1e-12)
        hits += sum(r.score >= np.sort(cosine)[-5] - 1e-12 for r in own)
    assert hits >= 0.95 * 5 * len(range(0, len(vectors), 50))
    assert {r.query for r in found} == set(range(0, len(vectors), 50))


def test_scores_equal_brute_force(spark):
    rows, vectors = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = top_scores(table, table.where("vec_id % 50 = 0")).collect()
    whole = np.vstack([np.floor(vectors.astype(float) * 256), np.zeros((1, vectors.shape[1]))]).astype(int)
    ids = np.append(np.arange(len(vectors)), 10_000)
    for q in [*range(0, len(vectors), 50), len(vectors)]:
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        own = sorted((r for r in found if r.query == ids[q]), key=lambda r: r.rank)
        assert [(r.id, r.score) for r in own] == [(ids[i], scores[i]) for i in best]


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], "x", 0), (1, [2.0, 1.0], "x", 0)], SCHEMA)
    for search in (nearest_neighbours, top_scores):
        assert [(r.query, r.id) for r in search(table, table.where("vec_id = 0")).collect()] == [(0, 1)]
        assert search(table.where("false"), table).collect() == []
        assert search(table, table.where("false")).collect() == []
