"""Keep or drop documents by weak supervision over simple quality rules.

Each rule votes that a text is good (1) or bad (-1), or abstains (0).  Expectation
maximisation over the counts of vote patterns estimates, without labels, how accurate each
rule is: how often it votes either way on good and on bad texts.  A text is kept when its posterior probability of being good is at least
one half.  Only DataFrame functions touch the texts; the estimation sees a table with one
row per vote pattern.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import checkpoint

WINDOW = 8
MIN_WORDS = 20
#: Percentage of repeated words above which a text fails.
MAX_REPEATED = 30
#: First guess of the probability that a text is good, without and with a vote against it.
FIRST_GUESS = (0.97, 0.1)
SPACE = r"[\x20\x09-\x0D]"


def _neighbours(hashes: str, distance: int) -> Column:
    """Each hash combined with the one ``distance`` places on."""
    kept = F.greatest(F.size(hashes) - distance, F.lit(0))
    later = F.slice(hashes, F.lit(distance + 1), kept)
    return F.zip_with(F.slice(hashes, F.lit(1), kept), later, lambda a, b: F.xxhash64(a, b))


def _repeated_windows(hashes: str) -> Column:
    """Windows as (hash, place), sorted; null unless some hash occurs twice."""
    seats = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(seats))


def _covered_words(seats: str) -> Column:
    """Words covered by windows whose hash occurs twice or more."""
    pairs = F.zip_with(
        F.slice(seats, F.lit(1), F.size(seats) - 1),
        F.slice(seats, F.lit(2), F.size(seats) - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    return F.aggregate(
        F.sort_array(F.array_distinct(F.flatten(pairs))),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )


def text_features(documents: DataFrame) -> DataFrame:
    """``doc_id`` and counts of words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select(
        F.col("doc_id").cast("long"),
        words.alias("words"),
        (F.size(F.split(text, r"[#*$%&|<>]")) - 1).alias("n_symbols"),
        lines.alias("lines"),
    )
    hashed = split.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.aggregate("words", F.lit(0), lambda n, w: n + F.length(w)).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
    )
    for distance in (1, 2, 4):  # hashes of 2, 4 and then 8 words
        hashed = hashed.withColumn("h", _neighbours("h", distance))
    hashed = hashed.withColumn("seats", _repeated_windows("h"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    repeated = F.when(F.col("seats").isNotNull(), _covered_words("seats")).otherwise(0)
    return hashed.select("doc_id", *[F.col(c).cast("long") for c in counts], repeated.cast("long").alias("n_repeat_words"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules, as votes on the columns of ``text_features``."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "length": _vote(F.col("n_words") >= 50, F.col("n_words") < MIN_WORDS),
        "word_size": _vote((F.col("word_chars") >= 3 * n) & (F.col("word_chars") <= 9 * n), (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 14 * n)),
        "symbols": _vote(F.col("n_symbols") * 50 <= n, F.col("n_symbols") * 5 > n),
        "repeated_lines": _vote(F.col("n_dup_lines") == 0, F.col("n_dup_lines") * 25 > n),
        "repeated_words": _vote(F.col("n_repeat_words") * 20 <= n, F.col("n_repeat_words") * 4 > n),
    }


def estimate_accuracies(patterns: dict[tuple[int, ...], int], steps: int = 50) -> tuple[float, list[dict[int, float]]]:
    """The prior log odds of a good text, and each rule's log odds for each of its votes."""
    rules = len(next(iter(patterns), ()))
    p_good = {v: FIRST_GUESS[-1 in v] for v in patterns}
    prior, weights = 0.0, [dict.fromkeys((-1, 0, 1), 0.0) for _ in range(rules)]
    for _ in range(steps):
        good = 1.0 + sum(n * p_good[v] for v, n in patterns.items())
        bad = 1.0 + sum(n * (1 - p_good[v]) for v, n in patterns.items())
        prior = math.log(good / bad)
        for k in range(rules):
            for vote in (-1, 0, 1):
                cast = [(n * p_good[v], n * (1 - p_good[v])) for v, n in patterns.items() if v[k] == vote]
                share_good, share_bad = ((1 / 3 + sum(c)) / total for c, total in zip(zip(*cast, (0, 0)), (good, bad), strict=True))
                weights[k][vote] = math.log(share_good / share_bad)
        p_good = {v: 1 / (1 + math.exp(-prior - sum(w[x] for w, x in zip(weights, v, strict=True)))) for v in patterns}
    return prior, weights


def judge_quality(documents: DataFrame) -> DataFrame:
    """The counts of ``text_features`` with ``base_failed``, ``p_good`` and ``kept`` for every row.

    A text fails outright with under 20 words or over 30 % repeated words; it is never
    kept.  Null and empty texts have no words and fail.  Repeated rows and null ids are
    judged like any others; other columns are not read.
    """
    rules = votes()
    rows = checkpoint(text_features(documents))
    counted = rows.select(*[v.alias(k) for k, v in rules.items()]).groupBy(*rules).count().collect()  # at most 3 ** rules
    prior, weights = estimate_accuracies({tuple(r)[:-1]: r["count"] for r in counted})
    odds = F.lit(prior)
    for vote, w in zip(rules.values(), weights, strict=False):
        odds = odds + F.when(vote < 0, w[-1]).when(vote > 0, w[1]).otherwise(w[0])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    p_good = 1 / (1 + F.exp(-odds))
    return rows.select("*", failed.alias("base_failed"), p_good.alias("p_good"), (~failed & (p_good >= 0.5)).alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality counts and verdict."""
    return judge_quality(spark.read.parquet(f"{base_dir}/documents.parquet"))
