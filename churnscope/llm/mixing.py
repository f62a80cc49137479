"""Sampling rates that bring a corpus to target shares of its domains.

Each document belongs to the domains in part: a naive Bayes classifier, learned from
labelled rows, gives its share of each.  Projected-gradient least squares then finds a
rate of at least zero for every document, starting from one, so that the expected words
per domain meet the targets.  Documents stay in one narrow table; a step sums one number
per domain.  Only DataFrame functions are used.
"""

from __future__ import annotations

import math
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import checkpoint

#: Word hashes the classifier tells apart, and labelled texts it learns from per domain.
BUCKETS = 4096
TEXTS_PER_DOMAIN = 3000
#: Words of evidence at which a posterior is as sharp as it gets.
EVIDENCE = 20
#: The fit ends when no domain is further from its target than this share of its words, or
#: when so many steps bring the largest gap down by less than a tenth.
TOLERANCE = 1e-4
PATIENCE = 10


def _word_buckets(text: Column) -> Column:
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))


def fit_domains(labelled: DataFrame, label: str) -> dict[str, list[float]]:
    """Per value of ``label``: the log probability of each word bucket.

    Uses about ``TEXTS_PER_DOMAIN`` texts of each value, chosen by hash.  Rows with a null
    label or text are left out.
    """
    rows = labelled.select(F.col(label).cast("string").alias("domain"), "text").where("domain IS NOT NULL AND text IS NOT NULL")
    sizes = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    if not sizes:
        return {}
    shares = F.create_map(*[F.lit(x) for d, n in sizes.items() for x in (d, min(1.0, TEXTS_PER_DOMAIN / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < shares[F.col("domain")] * 1_000_003)
    counts = chosen.select("domain", F.explode(_word_buckets(F.col("text"))).alias("bucket")).groupBy("domain", "bucket").count()
    seen = {d: [1.0] * BUCKETS for d in sorted(sizes)}
    for r in counts.collect():  # at most BUCKETS rows per domain
        seen[r["domain"]][r["bucket"]] += r["count"]
    return {d: [math.log(n / sum(c)) for n in c] for d, c in seen.items()}


def domain_evidence(buckets: str, domains: dict[str, list[float]]) -> Column:
    """The log likelihood of a text's word buckets under each of ``domains``."""

    def log_likelihood(table: list[float]) -> Column:
        values = F.split(F.lit(",".join(map(repr, table))), ",").cast("array<double>")  # one constant, not thousands
        return F.aggregate(buckets, F.lit(0.0), lambda total, bucket: total + F.get(values, bucket))

    return F.array(*map(log_likelihood, domains.values()))


def sampling_rates(documents: DataFrame, domains: dict[str, list[float]], targets: dict[str, float] | None = None) -> DataFrame:
    """``doc_id``, ``text_id``, ``n_words``, ``shares`` (domain to share) and ``rate`` per row.

    ``targets`` gives each domain's share of all words; without it, shares become
    proportional to the square roots of the present ones.  A domain without words can't
    be raised.  Targets that no rates can meet give the nearest ones and a warning.  Null and empty texts have no words, equal shares and rate 1.  Repeated rows
    and null ids are rated like any others.  Without domains every rate is 1.
    """
    names = list(domains)
    scored = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
    if not names:
        none = F.create_map().cast("map<string,double>")
        return scored.select("doc_id", "text_id", F.size(_word_buckets(F.col("text"))).alias("n_words"), none.alias("shares"), F.lit(1.0).alias("rate"))
    scored = scored.withColumn("buckets", _word_buckets(F.col("text")))  # split once, read by every domain
    scored = scored.select("doc_id", "text_id", F.size("buckets").alias("n_words"), domain_evidence("buckets", domains).alias("sums"))
    sharpness = F.least(F.lit(EVIDENCE), F.col("n_words")) / F.greatest(F.lit(1), F.col("n_words"))
    odds = F.transform("sums", lambda x: F.exp((x - F.array_max("sums")) * sharpness))
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    rows = checkpoint(
        scored.withColumn("odds", odds).select("doc_id", "text_id", "n_words", F.transform("odds", lambda x: x / total).alias("p"))
    )

    def words_at(rate: Column) -> list[float]:
        sums = [F.sum(rate * F.col("n_words") * F.get("p", F.lit(k))) for k in range(len(names))]
        return [x or 0.0 for x in rows.agg(*[x.alias(f"k{k}") for k, x in enumerate(sums)]).first()]

    rate = F.lit(1.0)
    present = words_at(rate)
    everything = sum(present)
    wanted = [targets.get(d, 0.0) for d in names] if targets else [math.sqrt(x) for x in present]
    goal = [everything * w / (sum(wanted) or 1.0) for w in wanted]
    now, largest = present, []
    while True:
        gaps = [(x - g) / s if s > 0 else 0.0 for x, g, s in zip(now, goal, present, strict=True)]
        largest.append(max(map(abs, gaps)))
        if largest[-1] < TOLERANCE:
            break
        if len(largest) > PATIENCE and largest[-1] > 0.9 * largest[-1 - PATIENCE]:
            warnings.warn(f"domains stay up to {largest[-1]:.2%} of their words from the targets", stacklevel=2)
            break
        slope = sum((F.get("p", F.lit(k)) * gap for k, gap in enumerate(gaps)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - slope)
        if len(largest) % PATIENCE == 0:  # keeps the expression short
            rows, rate = checkpoint(rows.withColumn("rate", rate)), F.col("rate")
        now = words_at(rate)
    shares = F.map_from_arrays(F.lit(names), F.col("p"))
    return rows.select("doc_id", "text_id", "n_words", shares.alias("shares"), F.when(F.col("n_words") > 0, rate).otherwise(1.0).alias("rate"))


def copies(rate: Column, *key: str) -> Column:
    """A whole number of copies whose expectation is ``rate``, fixed by a hash of ``key``."""
    return F.floor(rate + F.pmod(F.xxhash64(*key), F.lit(1_000_003)) / 1_000_003).cast("int")


def resample(documents: DataFrame, domains: dict[str, list[float]], targets: dict[str, float] | None = None) -> DataFrame:
    """``documents`` with each row repeated or left out as its rate asks."""
    rates = sampling_rates(documents, domains, targets).select(
        F.col("doc_id").alias("__id"), F.col("text_id").alias("__text_id"), copies(F.col("rate"), "doc_id", "text_id").alias("__copies")
    )
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__text_id"))
    times = F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__time")
    joined = documents.join(rates.distinct().where("__copies > 0"), same)
    return joined.select(*documents.columns, times).drop("__time")


def document_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates that even out the corpus's languages, each document shared among them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    rates = sampling_rates(docs, fit_domains(docs, "lang"))
    return rates.select("doc_id", "n_words", "shares", "rate", copies(F.col("rate"), "doc_id", "text_id").alias("copies"))
