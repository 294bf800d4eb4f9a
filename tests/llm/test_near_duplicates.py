import random
import re

import pytest

from emberline.llm.components import connected_components
from emberline.llm.near_duplicates import drop_near_duplicates, near_duplicates


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    """Smallest id reachable over all pairs that are similar enough."""
    sets = {i: shingles(t, width) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_up_rows():
    """Random texts, each with copies that differ in more and more words."""
    rng, rows = random.Random(5), []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 3, 30, 80]))]
        rows.append(" ".join(words))
        for edits in (0, 1, 2, 4, 8, 16):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            rows.append("  " + "\n".join(copy).upper())
    rows += [None, "", " \t\n", "é É", "one", "One", "a\u00a0b c", "long " * 40_000]
    return list(enumerate(rows))


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_brute_force(spark, width):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS size", "3 AS component")
    found = near_duplicates(docs, width=width).collect()
    assert {r.doc: (r["size"], r.component) for r in found} == brute_force(rows, width, 80)
    assert all(r.kept == (r.doc == r.component) for r in found)


def test_links_between_copies_of_a_missing_original(spark):
    """Copies in one crowded bucket, only some of which are similar."""
    rng = random.Random(1)
    base, rows = [f"b{i}" for i in range(60)], []
    for i in range(60):
        copy = list(base)
        for at in rng.sample(range(60), rng.choice([2, 3, 4])):
            copy[at] = f"y{rng.randrange(3)}"
        rows.append((i, " ".join(copy)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {r.doc: (r["size"], r.component) for r in found} == brute_force(rows, 2, 80)


def test_repeated_and_missing_ids(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (None, text), (2, text), (3, "other words here"), (3, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs)
    assert sorted((str(r.doc), str(r.component), r.kept) for r in found.collect()) == sorted([
        ("1", "1", True), ("1", "1", True), ("None", "None", True), ("2", "1", False), ("3", "3", True), ("3", "1", False),
        ("None", "None", True)])
    kept = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert sorted(map(str, kept)) == ["1", "3", "None", "None"]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (200, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    found = {n: c for n, c in found.items() if n != c}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
