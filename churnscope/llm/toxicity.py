"""Toxicity categories by a chain of linear models.

Each category has a logistic model over hashed words and the stems of longer words, so that
an insult is known by any ending.  Later models also see the earlier
categories' probabilities; for training these are out-of-fold predictions, so a model never
learns from probabilities that were fitted to its own texts.  The models are fitted on a
bounded sample of labelled texts and applied to all texts where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.words import NOT_IN_TERMS, slices, word_and_stem_hashes

FEATURES = 1 << 18
#: Bytes of the stems.
STEMS = range(4, 9)
#: At most about so many labelled texts are used, chosen by a hash of their ids.
TRAINING_TEXTS = 6000
FOLDS = 3
STEPS = 150
#: A word counts if its share of positive texts differs this clearly from that of all texts.
LEAST_CHI_SQUARE = 20.0
#: Weight of the squared coefficients against the mean loss.
PENALTY = 2e-4


def word_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct hashed words and stems of each text."""
    hashes, owners = word_and_stem_hashes(texts, STEMS, NOT_IN_TERMS)
    found = np.unique(owners * FEATURES + (hashes % np.uint64(FEATURES)).astype(np.int64))
    ends = np.searchsorted(found, np.arange(1, len(texts)) * FEATURES)
    return np.split((found % FEATURES).astype(np.int32), ends)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class LinearModel:
    """Logistic regression on word presence and a few dense columns, fitted with Adam."""

    def __init__(self, dense: int):
        self.words, self.dense, self.bias = np.zeros(FEATURES), np.zeros(dense), 0.0

    def scores(self, words: list[np.ndarray], dense: np.ndarray) -> np.ndarray:
        flat = np.concatenate([*words, np.zeros(0, np.int32)])
        rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
        return _sigmoid(np.bincount(rows, self.words[flat], len(words)) + dense @ self.dense + self.bias)

    def fit(self, words: list[np.ndarray], dense: np.ndarray, truth: np.ndarray) -> LinearModel:
        flat = np.concatenate([*words, np.zeros(0, np.int32)])
        rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
        share = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
        texts = np.bincount(flat, minlength=FEATURES)
        excess = np.bincount(flat, truth[rows], FEATURES) - share * texts
        telling = excess**2 > LEAST_CHI_SQUARE * share * (1 - share) * np.maximum(texts, 5)
        flat, rows = flat[telling[flat]], rows[telling[flat]]
        self.bias = float(np.log(share / (1 - share)))
        point = np.zeros(FEATURES + dense.shape[1] + 1)
        point[-1] = self.bias
        first, second = np.zeros_like(point), np.zeros_like(point)
        for step in range(1, STEPS + 1):
            margin = np.bincount(rows, point[flat], len(words)) + dense @ point[FEATURES:-1] + point[-1]
            error = (_sigmoid(margin) - truth) / len(truth)
            slope = np.concatenate([np.bincount(flat, error[rows], FEATURES), error @ dense, [error.sum()]])
            slope[:-1] += PENALTY * point[:-1]
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            point -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-5)
        self.words, self.dense, self.bias = point[:FEATURES], point[FEATURES:-1], float(point[-1])
        return self


def labelled_texts(documents: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """``text`` and categories of at most about ``TRAINING_TEXTS`` labelled documents, one row per id.

    The ids are drawn first, so all other texts stay where they are.
    """
    marks = labels.select("doc_id", *[F.col(c).cast("double") for c in categories]).dropna()
    marks = marks.groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
    share = min(1.0, TRAINING_TEXTS / max(1, marks.count()))
    drawn = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = documents.select("doc_id", F.col("text").cast("string")).where("text IS NOT NULL")
    return texts.join(F.broadcast(drawn), "doc_id").groupBy("doc_id", *categories).agg(F.min("text").alias("text"))


def fit_chain(documents: DataFrame, labels: DataFrame, categories: list[str]) -> list[LinearModel]:
    """One model per category, in order, from ``documents(doc_id, text)`` and ``labels`` with 0/1 columns.

    Null ids, texts and labels are left out.  An id labelled more than once takes the highest
    value of each category.  Without any labelled text, all probabilities are 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = pa.array([w.tobytes() for w in word_features(part.column(0))], pa.binary())
                yield pa.RecordBatch.from_arrays([words, *part.columns[1:]], ["words", "fold", *categories])

    # Copies of a text share a fold, so no model predicts a text it was fitted to.
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold")
    drawn = labelled_texts(documents, labels, categories).select("text", fold, *categories)
    sample = drawn.mapInArrow(run, ", ".join(["words binary", "fold long", *[f"{c} double" for c in categories]])).collect()
    sample.sort(key=lambda r: (r["fold"], r["words"]))
    words = [np.frombuffer(r["words"], np.int32) for r in sample]
    fold = np.array([r["fold"] for r in sample], int)
    known, chain = np.zeros((len(sample), 0)), []
    for category in categories:
        truth = np.array([r[category] for r in sample])
        model = LinearModel(known.shape[1])
        chain.append(model.fit(words, known, truth) if len(sample) else model)
        unseen = np.zeros(len(sample))
        for k in range(FOLDS):
            inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(inside) and len(outside) and category != categories[-1]:
                part = LinearModel(known.shape[1]).fit([words[i] for i in inside], known[inside], truth[inside])
                unseen[outside] = part.scores([words[i] for i in outside], known[outside])
        known = np.column_stack([known, unseen])
    return chain


def predict_categories(documents: DataFrame, chain: list[LinearModel], categories: list[str]) -> DataFrame:
    """``doc_id`` and ``p_<category>`` for every row; a null text counts as empty.

    Repeated rows and null ids are answered like any others; other columns are not read.
    """
    names = ["doc_id", *[f"p_{c}" for c in categories]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, known = word_features(part.column(1)), np.zeros((part.num_rows, 0))
                for model in chain:
                    known = np.column_stack([known, model.scores(words, known)])
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, known.T)], names)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, ", ".join(["doc_id long", *[f"{n} double" for n in names[1:]]]))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probabilities of poor quality and of toxicity, and whether it is toxic."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    categories = ["poor", "toxic"]
    found = predict_categories(docs, fit_chain(docs, labels, categories), categories)
    return found.withColumn("toxic", F.col("p_toxic") >= 0.5)
