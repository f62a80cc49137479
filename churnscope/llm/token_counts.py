"""Count tokens without writing the tokens.

Texts are cut into pre-tokens, the pieces that the tokenizer encodes one by one.  A small
hash table with the token counts of frequent pre-tokens is broadcast and answers most of
them.  The rest are encoded where they stand, and each worker process remembers them.  So
no pre-token is ever shuffled, and a text costs a few array operations per byte.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.words import SPACES, mix, slices, text_bytes

#: Slots of the broadcast table; it takes 9 bytes a slot at any size of the corpus.
SLOTS = 1 << 17
#: About so many texts, chosen by a hash of their ids, show which pre-tokens are frequent.
#: They decide how fast counting is, never a count.
SAMPLE_TEXTS = 2000
#: Tasks that read the sample, each reporting at most ``SLOTS / SAMPLE_TASKS`` pre-tokens.
SAMPLE_TASKS = 8
#: Pre-tokens that a worker process remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Bytes hashed in one array operation.
BLOCK = 1 << 18

_FACTOR = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_UP = np.cumprod(np.full(BLOCK, _FACTOR, np.uint64), dtype=np.uint64)
_DOWN = np.cumprod(np.full(BLOCK, pow(_FACTOR, -1, 1 << 64), np.uint64), dtype=np.uint64)


class PreTokens:
    """The tokenizer of this worker process and the counts it has found so far."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.encode("b b", add_special_tokens=False).ids != 2 * self.tokenizer.encode("b", add_special_tokens=False).ids:
            raise ValueError(f"{path} joins white space to words; their tokens can't be counted one by one")
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.may_cut = cut_rules({ord(c) for c in special if c.isascii() and not c.isalnum()})
        self.known: dict[int, int] = {}

    def lengths(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece."""
        return [len(x.ids) for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def look_up(self, keys: np.ndarray, first: np.ndarray, stops: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Token counts of distinct pre-tokens, given their keys and one place of each."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        found = [self.known.get(k, -1) for k in keys.tolist()]
        new = [i for i, n in enumerate(found) if n < 0]
        pieces = [data[a:b].tobytes().decode() for a, b in zip(first[new].tolist(), stops[new].tolist(), strict=True)]
        for i, n in zip(new, self.lengths(pieces) if new else [], strict=True):
            found[i] = self.known[int(keys[i])] = n
        return np.array(found, np.int64)


@cache
def pre_tokens(path: str) -> PreTokens:
    return PreTokens(path)


def cut_rules(in_special: set[int]) -> np.ndarray:
    """Whether a piece always ends between two bytes, by their classes.

    The vocabulary takes runs of letters, single digits and runs of other signs, and an
    apostrophe may belong to the letters after it.  Bytes beyond ASCII, and signs of the
    special strings, may belong to whatever stands beside them.
    """
    space, letter, digit, sign, apostrophe, unsure = range(6)
    kind = np.full(256, unsure, np.uint8)
    kind[:128] = sign
    for b in range(128):
        if chr(b).isalnum():
            kind[b] = letter if chr(b).isalpha() else digit
    kind[ord("'")] = apostrophe
    kind[list(in_special)] = unsure
    kind[list(SPACES)] = space
    cuts = np.zeros((6, 6), bool)
    cuts[space] = cuts[:, space] = True
    cuts[letter, [digit, sign, apostrophe]] = cuts[digit, [letter, digit, sign, apostrophe]] = True
    cuts[sign, [letter, digit]] = cuts[apostrophe, digit] = True
    return cuts[kind][:, kind]


def pieces_of(data: np.ndarray, ends: np.ndarray, may_cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of all texts begin and stop, white space left out."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = may_cut[data[:-1], data[1:]]
    cut[ends] = True
    at = np.flatnonzero(cut)
    words = ~np.isin(data[at[:-1]], SPACES)
    return at[:-1][words], at[1:][words]


def keys_of(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece's bytes; the few longer than a block are hashed by themselves."""
    keys = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = int(np.searchsorted(stops, base + BLOCK, side="right"))
        if to <= at:
            keys[at] = int.from_bytes(blake2b(data[base : stops[at]].tobytes(), digest_size=8).digest())
            at += 1
            continue
        sums = np.zeros(stops[to - 1] - base + 1, np.uint64)
        np.cumsum(_VALUES[data[base : stops[to - 1]]] * _UP[: len(sums) - 1], out=sums[1:])
        a, b = starts[at:to] - base, stops[at:to] - base
        keys[at:to] = mix((sums[b] - sums[a]) * _DOWN[a] + (b - a).astype(np.uint64))
        at = to
    return keys


def frequent_lengths(documents: DataFrame, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash table of pre-tokens' keys and token counts; a slot holds the most frequent key that falls on it."""
    share = min(1.0, SAMPLE_TEXTS / max(1, documents.count()))
    texts = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select(F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, lengths = pre_tokens(tokenizer_path), Counter(), {}
        for batch in batches:
            for part in slices(batch, "text"):
                data, ends = text_bytes(part.column(0))
                starts, stops = pieces_of(data, ends, words.may_cut)
                keys, first, times = np.unique(keys_of(data, starts, stops), return_index=True, return_counts=True)
                lengths.update(zip(keys.tolist(), words.look_up(keys, starts[first], stops[first], data).tolist(), strict=True))
                seen.update(dict(zip(keys.tolist(), times.tolist(), strict=True)))
        rows = [(k, n, lengths[k]) for k, n in seen.most_common(SLOTS // SAMPLE_TASKS) if lengths[k] < 256]
        columns = zip(*rows, strict=True) if rows else [[], [], []]
        kinds = [pa.uint64(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([arrays[0].view(pa.int64()), *arrays[1:]], ["key", "n", "tokens"])

    rows = texts.repartition(SAMPLE_TASKS).mapInArrow(run, "key long, n long, tokens long").toPandas()
    rows = rows.groupby("key", as_index=False).agg({"n": "sum", "tokens": "first"}).sort_values(["n", "key"])
    keys, tokens = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.uint8)
    found = rows["key"].to_numpy(np.int64).view(np.uint64)
    slots = (found % np.uint64(SLOTS)).astype(np.int64)
    keys[slots], tokens[slots] = found, rows["tokens"].to_numpy(np.uint8)
    return keys, tokens


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for every row.

    Counts equal the length of ``Tokenizer.encode(text, add_special_tokens=False)``; strings
    like ``<|endoftext|>`` inside a text are one token, as there.  The tokenizer must drop
    white space and take digits one by one.  A null text counts as empty: no bytes, no
    tokens.  Repeated rows and null ids are answered like any others, an empty table gives
    no rows, and other columns are not read.  ``tokenizer_path`` must be readable on every
    worker.  Pre-tokens are told apart by 64-bit hashes.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_lengths(rows, tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (table, tokens) = pre_tokens(tokenizer_path), frequent.value
        for batch in batches:
            for part in slices(batch, "text"):
                data, ends = text_bytes(part.column(1))
                starts, stops = pieces_of(data, ends, words.may_cut)
                keys = keys_of(data, starts, stops)
                slots = (keys % np.uint64(SLOTS)).astype(np.int64)
                lengths = tokens[slots].astype(np.int64)
                rare = np.flatnonzero((table[slots] != keys) | (lengths == 0))
                unique, first, back = np.unique(keys[rare], return_index=True, return_inverse=True)
                lengths[rare] = words.look_up(unique, starts[rare][first], stops[rare][first], data)[back]
                sums = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(ends)), pa.array(np.diff(sums))], ["doc_id", "n_bytes", "n_tokens"]
                )

    found = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), path)
