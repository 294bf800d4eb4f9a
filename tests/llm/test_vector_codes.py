import numpy as np
import pytest

from emberline.llm.vector_codes import assign_ball, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, code string, vector int"


def brute_force(vectors, parts, entries, rounds):
    """Every part against every entry; vectors in ascending order of their ids."""
    cut = np.floor(vectors.astype(float) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = cut[:entries].copy()

    def nearest():
        apart = ((cut[:, None] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=1), apart.min(axis=1).sum(axis=1)
    for _ in range(rounds):
        codes, _ = nearest()
        for part in range(parts):
            for entry in set(codes[:, part]):
                own = cut[codes[:, part] == entry, part]
                books[entry, part] = own.sum(axis=0) // len(own)
    return (*nearest(), books.transpose(1, 0, 2))


@pytest.mark.parametrize("entries, rounds", [(64, 2), (7, 4), (1, 1)])
def test_codes_equal_brute_force(spark, entries, rounds):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((30, 32))[rng.integers(0, 30, 2000)] + 0.3 * rng.standard_normal((2000, 32))).astype(np.float32)
    vectors[100:200] = vectors[3]  # ties and equal entries
    vectors[5] = vectors[3]
    table = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(6)
    coded, codebooks = compress_vectors(table, entries=entries, rounds=rounds)
    codes, error, books = brute_force(vectors, 16, entries, rounds)
    assert (codebooks == books).all()
    found = sorted(coded.collect())
    assert [list(r.code) for r in found] == codes.tolist() and [r.error for r in found] == error.tolist()
    assert coded.columns == ["vec_id", "embedding", "vector", "code", "error"]


def test_parts_near_their_entry_meet_no_other():
    entries = np.array([[0, 0], [100, 0], [0, 100]])
    nearest, distance = assign_ball(np.array([[3, 4], [60, 0], [50, 0]]), entries, np.array([0, 0, 1]))
    assert nearest.tolist() == [0, 1, 0] and distance.tolist() == [25, 1600, 2500]


def test_odd_vectors(spark):
    odd = [None, [None] * 16, [float("nan")] * 16, [1.0] * 15 + [float("inf")]]
    usable = [[], [1.0], [1e30] * 16, [0.5] * 17, [0.5] * 17]
    rows = [(i, v, None, None) for i, v in enumerate(odd + usable)] + [(None, [2.0] * 16, None, None)]
    coded, codebooks = compress_vectors(spark.createDataFrame(rows, SCHEMA), rounds=1)
    assert sorted((r.vec_id or -1, r.error) for r in coded.collect()) == [(-1, 0), (4, 0), (5, 0), (6, 0), (7, 0), (8, 0)]
    assert codebooks.shape == (16, 6, 2)
    for rows in ([], rows[:4]):
        coded, _ = compress_vectors(spark.createDataFrame(rows, SCHEMA))
        assert coded.collect() == []
