"""Alignment of repeated passages: what decides the cuts, and very long texts."""

from __future__ import annotations

import numpy as np

from churnscope.llm import line_dedup


def test_cuts_come_from_the_alignment(monkeypatch):
    lines, words = np.arange(40), np.full(40, 10)
    moved = np.concatenate([lines[20:], lines[:20]])
    assert len(line_dedup.shared_blocks(moved, words, lines, words, 50)) == 40
    monkeypatch.setattr(line_dedup, "patience_pairs", lambda later, earlier: [])
    assert len(line_dedup.shared_blocks(moved, words, lines, words, 50)) == 0


def test_blocks_in_any_order_and_number():
    rng = np.random.default_rng(5)
    for _ in range(100):
        blocks = np.split(rng.permutation(60), 10)  # ten blocks of six lines, ten words each
        earlier = np.concatenate(blocks)
        taken = [blocks[i] for i in rng.integers(0, 10, 12)]
        later = np.concatenate([x for block in taken for x in (block, rng.integers(1000, 2000, 1))])
        cut = line_dedup.shared_blocks(later, np.full(len(later), 10), earlier, np.full(60, 10), 50)
        assert cut.tolist() == np.flatnonzero(later < 1000).tolist()


def test_texts_of_many_lines(spark):
    lines = [f"line {i} of a long text" for i in range(100_000)]
    texts = ["\n".join(lines), "\n".join([*lines[50_000:], "new", *lines[:50_000]]), "\n".join(["same line here"] * 100_000)]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[2])], "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.cut_repeated_passages(docs).collect()}
    assert [found[i].text for i in range(4)] == [texts[0], "new", texts[2], ""]
    assert found[1].cut_words == 600_000 and found[3].cut_words == 300_000
