"""The five stages on a small made-up corpus."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer files")


def test_stages_keep_clean_texts_and_drop_the_rest(spark):
    rng = random.Random(3)
    words = {"en": "the and with from house river stone".split(), "de": "der und mit von haus fluss stein".split()}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice("abcdefgh") for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(["en", "de"] * 40)]
    passage = text("en", 70)
    rows += [(100, rows[0][1] + " extra", "en"), (101, passage + "\n" + text("en", 30), "en"), (102, text("en", 30) + "\n" + passage, "en")]
    rows += [(103, "12 34 !", None), (104, None, None), (105, rows[1][1], "de")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows], schema)

    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns and {r.doc_id for r in found.collect()} == {i for i, *_ in rows} - {103, 104}
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_lines(spark, found, "").collect()}
    assert passage in cut[101].text and passage not in cut[102].text and cut[102].n_chars == len(cut[102].text)
    assert 105 not in cut and cut[3].text == rows[3][1]
    kept = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, found, "").collect()}
    assert kept == {i for i, *_ in rows} - {100, 103, 104, 105}
    mixed = corpus_pipeline.mix_languages(spark, found, "")
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in found.collect()}

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and {r.doc_id for r in pieces} <= set(cut) - {100}
    assert all(len(r.ids) == 4 * r.length for r in pieces)
