"""Fill-in-the-middle examples equal a plain version and give the text back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import fill_in_middle as fim


def plain_example(doc_id, text):
    """The same example by regular expression and slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    n = len(units)
    if not text or any(m in text for m in fim.MARKERS) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = random.Random(2)
    texts = [None, "", "a", "ab cd", "has <P> in it", "<S>", "x<M", "<", "\n\n", "é", "日本語 text 😀 ok", "word " * 300_000, "z" * 2_000_000]
    return texts + ["".join(rng.choices("abcXYZ  <>SPM\n.é中😀", k=rng.randrange(0, 40))) for _ in range(1500)]


def test_examples_equal_the_plain_version(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts())] + [(7, "repeated row", "x")] * 2 + [(None, "no id at all", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    found = fim.fill_in_middle(docs).withColumn("back", fim.restored("output", "form")).collect()
    assert sorted((tuple(r)[:-1] for r in found), key=str) == sorted((plain_example(i, t) for i, t, _ in rows), key=str)
    texts = dict((i, t or "") for i, t, _ in rows[:-3])
    assert all(r.back == texts[r.doc_id] for r in found if r.doc_id not in (7, None))
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_ranks_equal_counts():
    classes = np.random.default_rng(0).integers(0, 4, 1000).astype(np.uint8)
    matrix = fim.WaveletMatrix(classes)
    at = np.arange(1001)
    for kind in range(4):
        assert matrix.rank(kind, at).tolist() == [int((classes[:i] == kind).sum()) for i in at]


def test_shares_and_markers(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"))
    assert fim.fill_in_middle(docs, rate=0.0).where("form <> 'plain'").count() == 0
    by_form = {r.form: r["count"] for r in fim.fill_in_middle(docs, rate=0.5, suffix_first=0.5).groupBy("form").count().collect()}
    assert 1850 < by_form["plain"] < 2150 and 850 < by_form["spm"] < 1150
    with pytest.raises(ValueError, match="overlap"):
        fim.fill_in_middle(docs, markers=("ab", "bc", "x"))
    assert fim.fill_in_middle(docs.limit(0)).collect() == []


def test_checksums_are_those_of_the_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    found = fim.document_examples(spark, f"{data_root}/odd").select("doc_id", F.col("restored_sha256").alias("sum"))
    expected = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sum"))
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
