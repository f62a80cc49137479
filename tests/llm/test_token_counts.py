"""Token counts equal those of the tokenizer."""

from __future__ import annotations

import os
import random

import pytest

from churnscope.llm import token_counts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer files")


def made_up_texts(n: int) -> list[str | None]:
    """Made-up strings of letters, digits, signs, marks, odd spaces and special strings."""
    rng = random.Random(5)
    parts = [*"aabbesStTdD''..,;:!?*#$%&|()<>\"-_5577  \n\t\x0b\x1cé  ßİΣ中́⃣٣½Ɤ", "<|endoftext|>", "don't", "endoftext|>", "<|ENDOFTEXT|>", "the"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 15))) for _ in range(n)]
    return [None, "", " \n ", "a" * 700_000, "12 " * 200_000 + "end", *texts]


def test_counts_equal_the_tokenizers(spark, monkeypatch):
    from tokenizers import Tokenizer

    texts = made_up_texts(8000)
    ids = [x.ids for x in Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    expected = sorted((i, len((t or "").encode()), len(x), len(x) > 2048) for i, (t, x) in enumerate(zip(texts, ids, strict=True)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    assert sorted(map(tuple, token_counts.count_tokens(docs, PATH).collect())) == expected
    monkeypatch.setattr(token_counts, "SAMPLE_TEXTS", 0)  # nothing frequent: every pre-token is encoded by the workers
    assert sorted(map(tuple, token_counts.count_tokens(docs, PATH).collect())) == expected


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "x")], "doc_id long, text string")
    found = token_counts.count_tokens(docs, PATH, limit=1).collect()
    assert sorted(map(str, map(tuple, found))) == ["(1, 7, 2, True)", "(1, 7, 2, True)", "(None, 1, 1, False)"]
    assert token_counts.count_tokens(docs.limit(0), PATH).collect() == []


def test_tokenizers_that_keep_white_space_are_refused(spark):
    with pytest.raises(ValueError, match="white space"):
        token_counts.PreTokens(os.path.join(os.path.dirname(PATH), "byte_bpe_50k.json"))


def test_whole_table_is_counted(spark, data_root):
    found = token_counts.document_token_counts(spark, f"{data_root}/odd")
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert found.count() == docs.count()
