"""Predict the language of texts with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A three-letter sequence is the
product of its letters' vectors, each rotated by its position; a text is the sum of its
sequences' vectors; a language is the sum of its training texts' unit vectors, less what
all languages share.  A text gets the language whose vector has the largest cosine.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 1024
#: Bits of a code point; three of them make the number of a sequence.
CODE_BITS = 21
#: At most about so many training texts are used per language, chosen by a hash of their rows.
TEXTS_PER_LANGUAGE = 4000


@cache
def _letters() -> np.ndarray:
    """Every letter's own code point, and 0 for anything else."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)], np.int64)


@cache
def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return tuple(rng.choice(np.array([-1, 1], np.int8), (n, DIMENSIONS)) for n in (256, (sys.maxunicode >> 8) + 1))


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The vector of each letter: the product of those of its code point's last byte and of the rest."""
    last, rest = _random_vectors()
    return last[letters & 255] * rest[letters >> 8]


def _sequence_vectors(sequences: np.ndarray) -> np.ndarray:
    codes = np.stack([sequences >> 2 * CODE_BITS, sequences >> CODE_BITS, sequences]) & ((1 << CODE_BITS) - 1)
    letters, at = np.unique(codes, return_inverse=True)
    first, second, third = at.reshape(codes.shape)
    vectors = letter_vectors(letters)
    return (np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]).astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """A unit vector per text; all zeros for a text without letters."""
    lowered = [(t or "").lower() for t in texts]
    codes = []
    for i, text in enumerate(lowered):
        s = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
        wanted = s[1:-1] > 0
        codes.append((i, (s[:-2] << 2 * CODE_BITS | s[1:-1] << CODE_BITS | s[2:])[wanted]))
    used, place = np.unique(np.concatenate([c for _, c in codes]), return_inverse=True)
    rows = np.repeat([i for i, _ in codes], [len(c) for _, c in codes])
    counts = np.bincount(rows * len(used) + place, minlength=len(texts) * len(used)).reshape(len(texts), -1)
    bundled = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(used), 1024):  # few vectors at a time, to need little memory
        part = slice(at, at + 1024)
        bundled += counts[:, part].astype(np.float32) @ _sequence_vectors(used[part])
    return bundled / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9)


def _text_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, 32):
        yield batch.slice(at, 32)


def _partial_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in _text_groups(batch):
            vectors = text_vectors(part.column(1).to_pylist())
            for lang, vector in zip(part.column(0).to_pylist(), vectors, strict=True):
                sums[lang] = sums.get(lang, 0) + vector.astype(float)
    if sums:
        yield pa.RecordBatch.from_pydict({"lang": list(sums), "profile": [v.tolist() for v in sums.values()]})


def fit_profiles(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A profile vector for each language of ``labelled(text, lang)``.

    Rows with a null text or language are left out.  Only the counts and one vector per
    language reach the driver.  An empty table gives no profiles.
    """
    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < shares[F.col("lang")] * 1_000_003)
    sums = (
        chosen.mapInArrow(_partial_profiles, "lang string, profile array<double>")
        .select("lang", F.posexplode("profile").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
    )
    profiles = {lang: np.zeros(DIMENSIONS) for lang in sorted(sizes)}
    for r in sums.collect():
        profiles[r["lang"]][r["at"]] = r["value"]
    unit = {k: v / max(float(np.linalg.norm(v)), 1e-9) for k, v in profiles.items()}
    shared = np.mean(list(unit.values()), axis=0) if len(unit) > 1 else 0
    return {k: v - shared for k, v in unit.items()}


def _answers(profiles: dict[str, np.ndarray]):
    """A function from texts to languages and scores."""
    names = [*sorted(profiles), UNKNOWN]
    unit = np.array([profiles[k] / max(float(np.linalg.norm(profiles[k])), 1e-9) for k in names[:-1]], np.float32)

    def answer(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        vectors = text_vectors(texts)
        lettered = np.abs(vectors).sum(axis=1) > 0
        cosines = vectors @ unit.T if len(unit) else np.zeros((len(vectors), 1), np.float32)
        best = np.where(lettered & (len(unit) > 0), cosines.argmax(axis=1), len(names) - 1)
        return [names[i] for i in best], np.where(lettered, cosines.max(axis=1), 0).clip(0, 1).astype(float)

    return answer


def predict_language(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) for every row.

    A null text, one without letters, and any text when there are no profiles get
    ``und`` with score 0.  Ties go to the first language by name.  Other columns are not
    read; repeated rows and null ids are answered like any others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answer = _answers(profiles)
        for batch in batches:
            for part in _text_groups(batch):
                names, scores = answer(part.column(1).to_pylist())
                columns = [part.column(0), pa.array(names, pa.string()), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def label_documents(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``documents`` with the predicted language in ``lang``; all other columns stay.

    Answers as ``predict_language`` does, in one pass that moves no row.
    """
    schema = documents.schema
    text_at, lang_at = schema.names.index("text"), schema.names.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answer = _answers(profiles)
        for batch in batches:
            for part in _text_groups(batch):
                names, _ = answer(part.column(text_at).to_pylist())
                columns = list(part.columns)
                columns[lang_at] = pa.array(names, pa.string())
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return documents.mapInArrow(run, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    predicted = predict_language(docs, fit_profiles(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
