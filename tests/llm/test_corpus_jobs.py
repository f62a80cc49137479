"""The corpus jobs' result columns, recomputed in plain Python from small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest

from churnscope.llm import jaccard_join, language, line_dedup, packing, quality, secrets, url_rules, vector_search
from tests.llm.test_corpus_operators import plain_counts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def corpus(spark):
    """A folder with ``documents`` and ``pages``, and the texts by id."""
    rng = random.Random(9)
    words = {"en": "the and with from house river stone".split(), "de": "der und mit von haus fluss stein".split()}
    texts = {i: " ".join(rng.choice(words[lang]) + rng.choice("abcdefgh") for _ in range(80)) for i, lang in enumerate(["en", "de"] * 30)}
    # All credentials are random characters made up for the test.
    key = "".join(rng.choices("0123456789abcdef", k=40))
    texts |= {100: texts[0] + " more", 101: texts[0], 102: "", 103: None, 104: f'é token = "{key}" and AKIA{"Q7" * 9}', 105: "two words"}
    texts |= {106: "two  WORDS", 107: "5 and 5. " * 3000}
    rows = [(i, t, ["en", "de"][i % 2] if i < 60 else None) for i, t in texts.items()]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    urls = ["https://WWW.Example.com/en/a", "http://example.com/en/", "http://a.example.com/en", "http://x.net/es/?q", "http://x.net/de/", None, "net/es/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder, texts


def test_secret_columns(spark, corpus):
    folder, texts = corpus
    found = {r.doc_id: r for r in secrets.document_secrets(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = sorted(secrets.pattern_spans(text or ""))
        joined = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert found[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == [sum(k == kind for _, k, _ in spans) for kind in range(3)]
        assert set(filter(None, joined.split(","))) <= set(found[i].spans.split(","))
    assert (found[104].n_assign, found[104].n_access, found[104].n_hex) == (1, 1, 1)


@pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer files")
def test_pieces_hold_every_id_once(spark, corpus):
    from tokenizers import Tokenizer

    folder, texts = corpus
    tokenizer, pieces, sequences = Tokenizer.from_file(PATH), {}, {}
    for r in packing.packed_pieces(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 4096


def test_page_rules(spark, corpus):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.page_verdicts(spark, corpus[0]).collect()}
    assert found[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert found[1] == ("example.com", "/en/", "example.com/en/", "block")
    assert found[2] == ("a.example.com", "/en", "com/", "allow")
    assert found[3] == ("x.net", "/es/", "net/es/", "block")
    assert found[4] == ("x.net", "/de/", None, "allow")
    assert found[5] == found[6] == ("", "", None, "allow")


def test_held_out_documents_and_languages(spark, corpus):
    folder, texts = corpus
    found = {r.doc_id: r for r in language.document_languages(spark, folder).collect()}
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i in texts)
    assert [found[i].lang_pred for i in range(60)] == ["en", "de"] * 30
    assert found[102].lang_pred == found[103].lang_pred == "und"


def test_components_of_near_copies(spark, corpus):
    folder, texts = corpus
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    smallest = {i: min([i, *[j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])]]) for i in sets}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_components(spark, folder).collect()}
    assert found == {i: (len(sets[i]), smallest[i]) for i in sets}
    assert found[100][1] == found[101][1] == 0 and found[106][1] == 105


def test_quality_columns(spark, corpus):
    folder, texts = corpus
    found = {r.doc_id: r for r in quality.document_quality(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        counts = plain_counts(text)
        assert tuple(found[i])[1:6] == counts
        assert found[i].base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (found[i].base_failed and found[i].kept)


def test_later_copies_are_cut(spark, corpus):
    folder, texts = corpus
    found = {r.doc_id: r for r in line_dedup.documents_without_repeats(spark, folder).collect()}
    assert {i: r.text for i, r in found.items()} == {**texts, 101: ""}
    assert {i: r.cut_words for i, r in found.items() if r.cut_words} == {101: 80}


def test_nearest_embeddings_of_every_twentieth(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(0, 0.2, 64) for i in range(90)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(100, None), (101, [None] * 64), (120, [float("nan")] * 64)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    whole = {i: np.floor(64 * v).astype(int) for i, v in vectors.items()}
    expected = []
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = vector_search.nearest_embeddings(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == expected
