"""Language profiles learn made-up languages and answer odd texts."""

from __future__ import annotations

import random

import numpy as np

from churnscope.llm import language

SYLLABLES = {"aa": ["ka", "to", "mi", "ren"], "bb": ["sch", "ung", "ä", "ber"], "cc": ["жи", "ра", "то", "нь"]}


def made_up_text(lang: str, rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(3)
    rows = [(i, made_up_text(lang, rng, 12), lang, 0.5) for i in range(60) for lang in SYLLABLES]
    schema = "doc_id long, text string, lang string, score double"
    profiles = language.fit_profiles(spark.createDataFrame(rows[:90] + [(None, None, "aa", None), (1, "x", None, None)], schema))
    assert sorted(profiles) == sorted(SYLLABLES)
    long = made_up_text("bb", rng, 30_000)
    odd = [(900, None, None, None), (901, "", None, None), (902, "12 *** 3", None, None), (None, long, None, None), (903, "ka", None, None)]
    found = language.predict_language(spark.createDataFrame(rows[90:] + odd, schema), profiles).collect()
    assert len(found) == len(rows[90:]) + len(odd)
    assert all(0 <= r.score <= 1 for r in found)
    truth = [r[2] for r in rows[90:]] + ["und", "und", "und", "bb", "aa"]
    assert sum(r.lang_pred == t for r, t in zip(found, truth, strict=True)) >= len(truth) - 1


def test_letter_spaced_texts_have_a_language(spark):
    rng = random.Random(5)
    rows = [(i, made_up_text(lang, rng, 12), lang) for i in range(60) for lang in SYLLABLES]
    spaced = [(i, " ".join(text.replace(" ", "")), lang) for i, text, lang in rows]  # as from a scan; made up for the test
    assert min(len(text) for _, text, _ in spaced) > 30
    profiles = language.fit_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language.predict_language(spark.createDataFrame(spaced, "doc_id long, text string, lang string"), profiles).collect()
    assert all(r.lang_pred != language.UNKNOWN and r.score > 0 for r in found)


def test_every_letter_has_its_own_vector():
    letters = np.array([ord(c) for c in "abzäöéßñжирань你好"] + [0x20000, 0x20100])
    vectors = language.letter_vectors(letters).astype(int)
    cosines = vectors @ vectors.T / language.DIMENSIONS
    assert (np.abs(cosines - np.eye(len(letters))) < 0.2).all()


def test_without_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.fit_profiles(empty) == {}
    assert language.predict_language(empty, {}).collect() == []
    rows = language.predict_language(spark.createDataFrame([(1, "hello")], "doc_id long, text string"), {}).collect()
    assert (rows[0].lang_pred, rows[0].score) == (language.UNKNOWN, 0.0)
