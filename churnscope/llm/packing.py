"""Pack tokenised documents into fixed-length training sequences.

Harmonic packing: a piece whose length lies in ``(C/(j+1), C/j]`` belongs to
class ``j``, and every bin of class ``j`` takes exactly ``j`` pieces, so placing a
piece needs no search and no knowledge of other bins.  Each Spark task keeps its
own open bins, at most one per class, and no data is shuffled.

Where a class would leave more than a small slack unused, the piece is cut at the
next reciprocal length, which fills its bin exactly.  What is still open when a task
ends (at most one bin per class) is joined end to end and cut at full sequences.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 4096
END_ID = 2
#: Words whose token ids a worker process remembers; more words cost time, not results.
CACHED_WORDS = 1_000_000
#: Symbols that always form tokens apart from the letters or digits before them.
TAIL = ".,;:!?*#$%&|"

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def stays_letters(word: str) -> bool:
    """Whether the vocabulary takes ``word`` as one run of letters, whatever follows it.

    Some letters become a letter and a mark when lower-cased.  Scripts beyond Cyrillic
    still gain letters, so their words are always encoded with what follows.
    """
    if word.isascii():
        return word.isalpha()
    return max(word) < "\u0530" and word.isalpha() and unicodedata.normalize("NFC", word).lower().isalpha()


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, kept from task to task."""
    return WordTokenizer(path)


class WordTokenizer:
    """Token ids of texts, as packed little-endian unsigned 32-bit integers.

    The vocabulary drops white space and never joins characters across it, so a
    text's ids are those of its space-separated words in order.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary for lower-case ASCII words, which need no normalising.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words made of letters alone: encoded as one text and cut where a word's last token ends."""
        text = " ".join(words)
        tokenizer = self.plain if text.isascii() else self.tokenizer
        ids = np.array(tokenizer.encode_batch_fast([text.lower() if text.isascii() else text], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) != len(words):  # a letter that lower-cases to more than letters
            return self._encode(words)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn(self, words: set[str]) -> None:
        known = self.known
        cores = {w: c for w in words if stays_letters(c := w.rstrip(TAIL))}
        letters = {c for c in cores.values() if c not in known}
        for part in ([w for w in letters if w.isascii()], [w for w in letters if not w.isascii()]):
            known.update(zip(part, self._encode_letters(part) if part else [], strict=True))
        whole = {w for w in words if w not in cores} | {w[len(c) :] for w, c in cores.items()}
        other = [w for w in whole if w not in known]
        if other:
            known.update(zip(other, self._encode(other), strict=True))
        known.update([(w, known[c] + known[w[len(c) :]]) for w, c in cores.items()])

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        for at in range(0, len(texts), 64):
            words = [(t or "").replace("\n", " ").split(" ") for t in texts[at : at + 64]]
            used = set().union(*words)
            missing = used.difference(self.known)
            if len(self.known) + len(missing) > CACHED_WORDS:
                self.known, missing = {"": b""}, used
            self._learn(missing)
            for ws in words:
                yield b"".join(map(self.known.__getitem__, ws))


def cut_lengths(length: int, capacity: int, slack: float) -> list[tuple[int, int]]:
    """Cut a document into (class, length) pieces that waste at most ``slack`` of a bin."""
    out = [(1, capacity)] * (length // capacity)
    rest = length % capacity
    while rest:
        j = capacity // rest
        if capacity - j * rest <= slack * capacity:
            return [*out, (j, rest)]
        exact = capacity // (j + 1)
        out.append((j + 1, exact))
        rest -= exact
    return out


class _Task:
    """The open bins of one task and the pieces of its closed ones."""

    def __init__(self, first_id: int, capacity: int, slack: float):
        self.next_id, self.capacity, self.slack = first_id, capacity, slack
        self.open: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.done.append((doc_id, start, len(ids) // 4, total, self.next_id, offset, ids))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        start, total = 0, len(ids) // 4
        for j, length in cut_lengths(total, self.capacity, self.slack):
            bin_ = self.open.setdefault(j, [])
            bin_.append((doc_id, start, total, ids[4 * start : 4 * (start + length)]))
            start += length
            if len(bin_) == j:
                self.close(self.open.pop(j))

    def finish(self) -> None:
        room, bin_ = self.capacity, []
        for doc_id, start, total, ids in (p for _, pieces in sorted(self.open.items()) for p in pieces):
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                bin_.append((doc_id, start, total, part))
                start, room = start + len(part) // 4, room - len(part) // 4
                if not room:
                    self.close(bin_)
                    room, bin_ = self.capacity, []
        if bin_:
            self.close(bin_)

    def batches(self, at_least: int) -> Iterator[pa.RecordBatch]:
        if len(self.done) >= max(1, at_least):
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = [x.split()[0] for x in PIECE_SCHEMA.split(", ")]
            columns = [pa.array(c, k) for c, k in zip(zip(*self.done, strict=True), kinds, strict=True)]
            self.done = []
            yield pa.RecordBatch.from_arrays(columns, names)


def pack(
    documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID, slack: float = 1 / 32
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and its token ids.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.  ``ids``
    holds little-endian unsigned 32-bit integers.  Every document ends with
    ``end_id``, so a null or empty text is a document of one token.  Repeated rows and
    null ids are packed like any others.  An empty table gives no rows.
    ``tokenizer_path`` must be readable on every worker.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer_path)
        task = _Task(TaskContext.get().partitionId() << 40, capacity, slack)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, ids in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist()), strict=True):
                    task.add(doc_id, ids + end)
                    yield from task.batches(500)
        task.finish()
        yield from task.batches(1)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE_SCHEMA)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(spark.read.parquet(f"{base_dir}/documents.parquet"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
