"""Find credentials in texts with fixed patterns and a linear-chain conditional random field.

The random field tags every token as the beginning of a secret, its inside, or outside, from
its shape, its place, such as after a colon and a word that announces a secret, the words
beside it, and the file: how much of it assigns values, and whether it looks like code.
Viterbi finds the best sequence.  It learns from what the patterns find in a bounded sample, also
with made-up values and ordinary words in the same places, and so finds secrets of other
lengths and kinds that no pattern covers.

A token whose score is so low that no neighbours can make up for it is outside in every best
sequence.  Such tokens separate their two sides, so each run of others is decoded on its own,
with the same result as decoding whole texts.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")

#: Everything between separators; full stops count only inside a token.
TOKEN = re.compile(r"""([^\s"'`:=,;()\[\]{}<>|.]+(?:\.+[^\s"'`:=,;()\[\]{}<>|.]+)*)""")
_KINDS = str.maketrans({c: k for k, cs in {"0": string.digits, "A": string.ascii_uppercase, "a": string.ascii_lowercase, "#": string.punctuation}.items() for c in cs})
_HEXADECIMAL = frozenset(string.hexdigits)
ANNOUNCING = re.compile(r"pass|pwd|secret|token|key|auth|bearer|credential|login", re.I)
OUTSIDE, BEGIN, INSIDE = range(3)
#: At most about so many texts are used for learning, chosen by a hash.
TRAINING_TEXTS = 4000
EPOCHS = 6
N_FEATURES = 1 << 16
#: Tokens whose scores a worker remembers.
REMEMBERED = 200_000

Span = tuple[int, int, int]  # start, kind, end


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, in code points."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]


def _hashed(names: list[str]) -> list[int]:
    return [int.from_bytes(hashlib.blake2b(x.encode("utf-8", "replace"), digest_size=4).digest(), "little") % N_FEATURES for x in names]


def token_shape(token: str) -> tuple[int, ...]:
    """Rough length, shares of digits, capitals, other letters and signs, variety, changes between these, and whether hexadecimal."""
    kinds, n = token.translate(_KINDS), len(token)
    if not token.isascii():
        kinds = re.sub("[^0A#]", "a", kinds)
    shares = [-(-4 * kinds.count(k) // n) for k in "0Aa#"]
    changes = min(6, sum(map(ne, kinds, kinds[1:])))
    return min(10, n // 4), *shares, len(set(token)) * 4 // min(n, 40), changes, bool(shares[0]) and _HEXADECIMAL.issuperset(token)


@cache
def shape_features(shape: tuple[int, ...]) -> list[int]:
    """Hashed features of a ``token_shape``."""
    return _hashed(["bias", *[f"shape {i} {x}" for i, x in enumerate(shape)]])


def gap_kind(gap: str) -> int:
    """What separates a token from the one before: 1 for a quotation mark, plus 2 for an assignment."""
    return (gap[-1:] in ('"', "'", "`")) + 2 * ("=" in gap or ":" in gap)


@cache
def place_features(place: int) -> list[int]:
    """Hashed features of a ``gap_kind``, plus 4 after a word that announces a secret, plus 8 before an assignment, plus 16 times the ``file_kind``."""
    near = [f"quoted {place & 1}", f"assigned {place & 2}", f"announced {place & 4}", f"named value {place & 6 == 6}", f"name {place & 8}"]
    return _hashed([*near, f"file {place >> 4}", f"file {place >> 4} assigned {place & 2}"])


def file_kind(text: str, places: np.ndarray) -> int:
    """How many of a text's tokens are assigned values (0 none, 1 few, 2 some, 3 many), plus 4 with signs of code."""
    assigned = np.count_nonzero(places & 2)
    return (assigned > 0) + (20 * assigned > len(places)) + (5 * assigned > len(places)) + 4 * any(x in text for x in "{};")


def beside_feature(side: str, word: str) -> list[int]:
    """Hashed feature of standing ``after`` or ``before`` a word."""
    return _hashed([f"{side} {word.lower()}"])


class _Remembered(dict):
    """Results of a function of strings, kept for the first ``REMEMBERED`` of them."""

    def __init__(self, function: Callable[[str], float]) -> None:
        self.function = function

    def __missing__(self, key: str) -> float:
        value = self.function(key)
        if len(self) < REMEMBERED and len(key) < 100:
            self[key] = value
        return value


_gap_kinds = _Remembered(gap_kind)
_announcing = _Remembered(lambda token: 4 * bool(ANNOUNCING.search(token)))


def split_tokens(text: str) -> tuple[list[str], list[str], np.ndarray]:
    """All tokens, the gaps before each and after the last, and the tokens' places."""
    parts = TOKEN.split(text)
    gaps, tokens = parts[::2], parts[1::2]
    places = np.fromiter(map(_gap_kinds.__getitem__, gaps[:-1]), np.int64, len(tokens))
    named = np.fromiter(map(_announcing.__getitem__, tokens), np.int64, len(tokens))
    places[1:] |= named[:-1]
    places[2:] |= named[:-2]
    places[:-1] |= 4 * (places[1:] & 2)
    return tokens, gaps, places + 16 * file_kind(text, places)


def token_features(tokens: list[str], places: list[int], i: int) -> list[int]:
    """All features of a token among its neighbours."""
    found = shape_features(token_shape(tokens[i])) + place_features(places[i])
    found += beside_feature("after", tokens[i - 1]) if i else []
    return found + (beside_feature("before", tokens[i + 1]) if i + 1 < len(tokens) else [])


def token_starts(tokens: list[str], gaps: list[str]) -> np.ndarray:
    """Where each token begins, in code points."""
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.cumsum(np.fromiter(map(len, gaps[:-1]), np.int64, len(tokens)) + lengths) - lengths


class Tagger:
    """Weights of features for secrets against other tokens, and of neighbouring labels."""

    def __init__(self) -> None:
        self.features, self.moves = np.zeros(N_FEATURES), np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = -1e6  # an inside needs a beginning

    def score(self, features: list[int]) -> float:
        return float(self.features[features].sum()) - 0.01  # without examples everything is outside

    def hopeless(self) -> float:
        """Below this score a token is outside whatever its neighbours are: at most three moves change with it."""
        possible = self.moves[self.moves > -1e5]
        return -3 * float(np.ptp(possible))

    def decode(self, scores: np.ndarray) -> list[int]:
        """The best labels by Viterbi, with outside tokens before and after."""
        best, back = self.moves[OUTSIDE] + [0, scores[0], scores[0]], []
        for x in scores[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + [0, x, x]
        labels = [int((best + self.moves[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def learn(self, run: list[list[int]], truth: list[int], rate: float) -> None:
        """One step up the log likelihood, by forward and backward sums."""
        e = np.array([[0, x, x] for x in map(self.score, run)])
        forward, backward = [self.moves[OUTSIDE] + e[0]], [self.moves[:, OUTSIDE]]
        for emission in e[1:]:
            forward.append(np.logaddexp.reduce(forward[-1][:, None] + self.moves, axis=0) + emission)
        for emission in e[:0:-1]:
            backward.append(np.logaddexp.reduce(self.moves + emission + backward[-1], axis=1))
        backward.reverse()
        total = np.logaddexp.reduce(forward[-1] + backward[-1])
        moves = np.zeros((3, 3))
        for i, f in enumerate(run):
            chance = np.exp(forward[i] + backward[i] - total)
            np.add.at(self.features, f, rate * ((truth[i] != OUTSIDE) - chance[1:].sum()))
            if i:
                moves -= np.exp(forward[i - 1][:, None] + self.moves + e[i] + backward[i] - total)
                moves[truth[i - 1], truth[i]] += 1
        self.moves += rate * moves


def _made_up_value(rng: random.Random) -> str:
    characters = rng.choice([string.ascii_letters + string.digits, string.ascii_letters, string.ascii_letters + string.digits + "!#$%&*+-/@_"])
    return "".join(rng.choices(characters, k=rng.randint(8, 40)))


def training_runs(text: str) -> Iterator[tuple[list[list[int]], list[int]]]:
    """Features and labels of short runs of tokens: around secrets, around what could be one, and anywhere."""
    tokens, gaps, places = split_tokens(text)
    if not tokens:
        return
    rng = random.Random(text)
    starts = token_starts(tokens, gaps)
    values = [m.span(2) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6] + [(a, b) for a, k, b in pattern_spans(text) if k]
    secret = np.zeros(len(tokens), bool)
    for a, b in values:
        secret[max(0, np.searchsorted(starts, a, side="right") - 1) : np.searchsorted(starts, b)] = True
    likely = [i for i, t in enumerate(tokens) if not secret[i] and (places[i] & 15 or len(t) >= 16 or any(map(str.isdigit, t)))]
    known = np.flatnonzero(secret).tolist()[:20]
    others = [*rng.sample(likely, min(4, len(likely))), rng.randrange(len(tokens))]

    def run(at: int, token: str, place: int, label: bool) -> tuple[list[list[int]], list[int]]:
        around = range(max(0, at - 2), min(len(tokens), at + 3))
        first = max(0, at - 3)
        near, near_places = tokens[first : at + 4], places[first : at + 4].tolist()
        near[at - first], near_places[at - first] = token, place
        features = [token_features(near, near_places, i - first) for i in around]
        inside = [label if i == at else bool(secret[i]) for i in around]
        return features, [x and (INSIDE if i and inside[i - 1] else BEGIN) or OUTSIDE for i, x in enumerate(inside)]

    for at in known + others:
        yield run(at, tokens[at], int(places[at]), bool(secret[at]))
    file = int(places[0]) & ~15
    for at in known:
        if places[at] & 6 == 6:
            for _ in range(4):
                yield run(at, _made_up_value(rng), file + 6 + rng.randrange(2), True)
                if at and places[at - 1] & 8:  # names can look like values
                    yield run(at - 1, _made_up_value(rng), int(places[at - 1]) | 4 * rng.randrange(2), False)
                word = rng.randrange(len(tokens))
                if not secret[word]:
                    yield run(at, tokens[word], file + 6 + rng.randrange(2), False)


def fit_tagger(documents: DataFrame) -> Tagger:
    """Learn from runs of tokens in a sample of texts, labelled by the patterns.

    About ``TRAINING_TEXTS`` texts are drawn; of each, the first 20 secret tokens are learned from.
    """
    rows = documents.select("text", "doc_id").where("text IS NOT NULL AND doc_id IS NOT NULL")
    share = min(1.0, TRAINING_TEXTS / max(1, rows.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [x for text in batch.column(0).to_pylist() for x in training_runs(text)]
            kinds = [pa.list_(pa.list_(pa.int32())), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in runs], kinds[k]) for k in (0, 1)], ["features", "labels"])

    # Drawn by id: copies of one text enter in proportion, not all together.
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select("text")
    examples = chosen.mapInArrow(run, "features array<array<int>>, labels array<int>").collect()
    examples.sort(key=lambda r: hashlib.blake2b(repr(r).encode()).digest())
    tagger = Tagger()
    for epoch in range(EPOCHS):
        for r in examples:
            tagger.learn(r["features"], r["labels"], 0.2 / (1 + epoch))
    return tagger


def secret_tagger(tagger: Tagger) -> Callable[[str], list[Span]]:
    """A function that gives the secrets that the random field finds in a text."""
    shape_score = cache(lambda shape: tagger.score(shape_features(shape)))
    scores_of = _Remembered(lambda token: shape_score(token_shape(token)))
    at_place = np.array([tagger.features[place_features(place)].sum() for place in range(128)])
    after, before = (_Remembered(lambda word, side=side: tagger.features[beside_feature(side, word)].sum()) for side in ("after", "before"))
    least = tagger.hopeless()

    def tagged_spans(text: str) -> list[Span]:
        tokens, gaps, places = split_tokens(text)
        scores = np.fromiter(map(scores_of.__getitem__, tokens), float, len(tokens)) + at_place[places]
        scores[1:] += np.fromiter(map(after.__getitem__, tokens[:-1]), float)
        scores[:-1] += np.fromiter(map(before.__getitem__, tokens[1:]), float)
        possible = np.flatnonzero(scores >= least)
        if not len(possible):
            return []
        found: list[Span] = []
        starts = token_starts(tokens, gaps)
        for run in np.split(possible, np.flatnonzero(np.diff(possible) > 1) + 1):
            for i, label in zip(run.tolist(), tagger.decode(scores[run]), strict=True):
                start = int(starts[i])
                end = start + len(tokens[i]) + len(gaps[i + 1]) - len(gaps[i + 1].lstrip("="))  # with base64 padding
                if label == BEGIN:
                    found.append((start, 3, end))
                elif label == INSIDE:
                    found[-1] = (found[-1][0], 3, end)
        return found

    return tagged_spans


def _uncovered(spans: list[Span], known: list[Span]) -> list[Span]:
    """The spans that do not lie within a known one."""
    known = sorted(known)
    starts, reach = [a for a, _, _ in known], [0, *accumulate((b for _, _, b in known), max)]
    return [s for s in spans if reach[bisect_right(starts, s[0])] < s[2]]


def find_secrets(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id`` and ``found``, an array of (kind, start, end), for every row.

    Spans count code points, the end excluded, and are ordered by start, then kind.  Tagged
    spans that a pattern's span already covers are left out.  A null text counts as empty.
    Repeated rows and null ids are scanned like any others; other columns are not read.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagged_spans = secret_tagger(tagger)
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                known = pattern_spans(text or "")
                more = _uncovered(tagged_spans(text or ""), known)
                found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(known + more)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "found"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, found array<struct<kind:string,start:long,end:long>>")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per pattern, a checksum of the patterns' spans, and all spans of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = find_secrets(docs, fit_tagger(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != KINDS[3])
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
