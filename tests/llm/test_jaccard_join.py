"""The similarity join finds exactly the groups that comparing all pairs finds."""

from __future__ import annotations

import random

import pytest

from churnscope.llm import graph, jaccard_join


def brute_force(texts: list[str | None], size: int, percent: int) -> list[tuple[int, int]]:
    """(set size, smallest reachable position) of each text, from all pairs."""
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = (text or "").translate(fold).replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    lexicon = [f"w{i}" for i in range(300)] + ["the", "of", "É", "Ünder"]
    common = " ".join(rng.choices(lexicon, k=30))
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "one two", "ONE  two", "one two three", "A " * 50, "a a a a a"]
    for _ in range(25):
        words = rng.choices(lexicon, k=rng.choice([8, 40, 120]))
        for _ in range(rng.choice([1, 2, 5])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(lexicon)
            texts.append(" ".join(copy))
        texts.append(common + "\n" + " ".join(rng.choices(lexicon, k=10)))
    words = rng.choices(lexicon, k=100)
    for i in range(60):  # a large group of near copies
        copy = list(words)
        copy[i] = "changed"
        texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_matches_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)  # so that groups span blocks
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    rows = jaccard_join.similar_groups(docs, size, percent).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(rows) == len(texts)
    assert [found[i] for i in range(len(texts))] == brute_force(texts, size, percent)


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame(
        [(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "e f g h"), (4, "e f g h"), (2, "e f g h"), (1, None)],
        "doc_id long, text string",
    )
    rows = jaccard_join.similar_groups(docs, 3, 90).collect()
    assert len(rows) == 7
    assert {r.component_id for r in rows if r.text_id == next(x.text_id for x in rows if x.doc_id == 2)} == {2}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_groups(empty).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 200), (300, None)]
    rows = graph.components(spark.createDataFrame(edges, "a long, b long")).collect()
    found = {r.node: r.root for r in rows}
    assert len(found) == len(rows)
    assert all(found[i] == 0 for i in range(51)) and all(found[100 + i] == 100 for i in range(30))
    assert len(found) == 51 + 30
