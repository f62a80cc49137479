"""Packing keeps every token once, in order, with little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from churnscope.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer files")

# Made-up texts: odd white space, symbols, letters that change when lower-cased, null and empty.
TEXTS = [
    "Hello, world!\nIt's a test... of *** words***, 12.5% done",
    None,
    "",
    " \t\x1c \n",
    "İstanbul Å̊ été ΣΑΣ, l'été 你好。ok",
    "word " * 9000,
    "same text",
    "same text",
] + [f"short document number {i} " * (i % 40) for i in range(300)]


def test_every_token_lies_in_one_piece(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")
    rows = packing.pack(docs.repartition(2), PATH).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces[:-1]]).tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    used = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces[:-1]]).tolist()
        used += (total := sum(r.length for r in pieces))
        assert total <= packing.CAPACITY
    assert len(by_sequence) * packing.CAPACITY - used < 0.05 * used + 2 * packing.CAPACITY


def test_ids_equal_the_tokenizers_in_any_order():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(PATH)
    rng = random.Random(3)
    # Made-up strings of letters, digits, signs, marks and odd spaces, so that each word meets every ending.
    alphabet = "aabbesStTdD''..,,;:!?*#$%&|()<>\"-_5577  \n\t\u00a0éßİıΣσЖё中あ\u0301\u0307٣½ǅ\ua7cb"
    texts = ["5 and 5.", 'he said " yes ".', "( a ) b ).", "see ).", "<|endoftext|>. |endoftext|>"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(1, 14))) for _ in range(40_000)]
    expected = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for order in (range(len(texts)), range(len(texts) - 1, -1, -1)):
        words = packing.WordTokenizer(PATH)
        found = words.encode([texts[i] for i in order])
        assert all(np.frombuffer(ids, "<u4").tolist() == expected[i] for i, ids in zip(order, found, strict=True))


def test_cut_lengths_waste_little():
    for length in range(1, 9000, 7):
        pieces = packing.cut_lengths(length, 4096, 1 / 32)
        assert sum(n for _, n in pieces) == length
        assert all(j * n <= 4096 and 4096 - j * n <= 4096 / 32 + j for j, n in pieces)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
