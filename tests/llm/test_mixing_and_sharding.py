import zlib
from collections import defaultdict

import numpy as np

from emberline.llm.mixing import fit_budget, mix_sources, take_mix
from emberline.llm.sharding import assign_shards, schedule

SCHEMA = "doc_id long, text string, source string, size string"


def made_up_rows():
    """A hot source, repeated rows, empty texts, and a null source."""
    rows = [(i, "word " * (1 + i * 7 % 50), "hot" if i % 3 else f"s{i % 5}", "x") for i in range(600)]
    return rows + [(600, None, "s1", "x"), (601, "", None, "x"), (602, "a b c", None, "x"), (602, "a b c", None, "x"), (None, "d e", "s2", "x")]


def test_budget_is_met_as_well_as_any_choice_can():
    lengths, counts = np.array([3, 5, 100, 70_001]), np.array([10, 10, 50, 3])
    sums = {0}
    for length, count in zip(lengths.tolist(), counts.tolist()):
        sums = {s + length * n for s in sums for n in range(count + 1)}
    for budget in (0, 1, 3, 11, 499, 5080, 80_000, 215_083, 10**9):
        taken = fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert (taken * lengths).sum() == max(s for s in sums if s <= budget)


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
        assert r["size"] == len((next(t for i, t, *_ in made_up_rows() if i == r.doc) or "").split())
        assert 0 <= r.copies <= 3 and (r["size"] or not r.copies)
    weight = {s: (1, 2, 3)[k % 3] for k, s in enumerate(sorted(sources, key=lambda s: (s is None, s)))}
    total = sum(r["size"] for r in rows)
    assert abs(sum(own[0].target for own in sources.values()) - total) < 1e-6
    levels = set()
    for source, own in sources.items():
        size = sum(r["size"] for r in own)
        assert own[0].source_size == size and own[0].target <= 3 * size + 1e-9
        if own[0].target < 3 * size - 1e-9:
            levels.add(round(own[0].target / weight[source], 6))
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 3
    assert len(levels) == 1  # all sources below their limit share by weight
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    assert taken.where("source = 'hot'").count() == sum(r.copies for r in sources["hot"])


def test_largest_go_first_to_the_least_loaded():
    assert schedule([3, 9, 5, 5, 1], 2) == [1, 0, 1, 1, 0] or schedule([3, 9, 5, 5, 1], 2) == [0, 0, 1, 1, 1]
    assert schedule([], 3) == []


def test_shards_keep_equal_texts_and_even_bytes(spark):
    rows = made_up_rows() + [(1000 + i, "copy of one text", "c", "x") for i in range(400)]
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), shards=4).collect()
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t, *_ in rows}
    place, loads, slots = {}, defaultdict(int), defaultdict(list)
    for r in found:
        assert r["size"] == len(texts[r.doc].encode()) + 1 and r.crc32 == zlib.crc32(texts[r.doc].encode())
        assert place.setdefault(texts[r.doc], r.shard) == r.shard
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).collect() == [] and assign_shards(empty).collect() == []
