"""Delete passages that a document shares, line by line, with an earlier one.

Single lines are often common, so documents are paired through rarer keys: from every
line on, and back from every line, the hashes of just as many lines as make a passage.
Each key that stands in several documents leads from every later one to the first that has
it, so a group of copies gives one pair per copy, and no repeated passage is missed.  A
patience diff aligns the lines of each pair, and aligned blocks with enough words are cut
from the later document.  One alignment keeps the order of lines, so passages that moved, or
whose lines also stand elsewhere, can be left; the diff then aligns the stretches around
them once more, each with its place in the earlier document.  "Earlier" means the smaller
``doc_id``.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.words import mix
from churnscope.session import checkpoint

#: Words that an aligned block needs to be cut.
MIN_WORDS = 50
_FACTOR = 0x9E3779B97F4A7C15


def passages(lines: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the shortest runs of lines that hold ``min_words`` words.

    One begins at each line with words and one ends at each, as far as the text has enough.
    Together they cover every longer run.
    """
    upto = np.concatenate([np.zeros(1, np.int64), np.cumsum(words, dtype=np.int64)])
    worded = np.flatnonzero(words)
    on, back = worded[upto[worded] + min_words <= upto[-1]], worded[upto[worded + 1] >= min_words]
    starts = np.concatenate([on, np.searchsorted(upto, upto[back + 1] - min_words, side="right") - 1])
    ends = np.concatenate([np.searchsorted(upto, upto[on] + min_words), back + 1])
    up, down = (np.cumprod(np.full(len(lines), x, np.uint64), dtype=np.uint64) for x in (_FACTOR, pow(_FACTOR, -1, 2**64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(lines.view(np.uint64)) * up, dtype=np.uint64)])
    return starts, ends, mix((sums[ends] - sums[starts]) * down[starts]).view(np.int64)


def _find_keys(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(1), batch.column(2), strict=True)
            keys = [np.unique(passages(*(x.values.to_numpy(zero_copy_only=False) for x in row), min_words)[2]) for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], ["doc", "lines", "words", "keys"])

    return run


def _numbered(lines: list[int], at: int, end: int) -> list[tuple[int, int]]:
    """Each line with how often it came before."""
    seen: Counter = Counter()
    out = []
    for x in lines[at:end]:
        out.append((x, seen[x]))
        seen[x] += 1
    return out


def patience_pairs(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of equal lines, rising in both documents.

    Lines that are unique on both sides are matched first, by their longest rising run;
    the stretches between matches are then treated alike.  Where no line is unique, the
    first, second and further occurrences of equal lines are matched instead.
    """
    out, todo = [], [(0, len(later), 0, len(earlier))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and later[a] == earlier[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and later[a_end - 1] == earlier[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        times_a, times_b = Counter(later[a:a_end]), Counter(earlier[b:b_end])
        place = {x: i for i, x in enumerate(earlier[b:b_end], b) if times_b[x] == 1 == times_a[x]}
        matches = [(i, place[x]) for i, x in enumerate(later[a:a_end], a) if x in place]
        if not matches and not times_a.keys().isdisjoint(times_b):
            place = {x: i for i, x in enumerate(_numbered(earlier, b, b_end), b)}
            matches = [(i, place[x]) for i, x in enumerate(_numbered(later, a, a_end), a) if x in place]
        tops: list[int] = []  # smallest end of a rising run of each length
        ends: list[int] = []
        back = []
        for n, (_, j) in enumerate(matches):
            at = bisect_left(tops, j)
            tops[at : at + 1], ends[at : at + 1] = [j], [n]
            back.append(ends[at - 1] if at else -1)
        n, run = ends[-1] if ends else -1, []
        while n >= 0:
            run.append(matches[n])
            n = back[n]
        for i, j in run:  # from the last to the first
            out.append((i, j))
            todo.append((i + 1, a_end, j + 1, b_end))
            a_end, b_end = i, j
        if run:
            todo.append((a, a_end, b, b_end))
    return sorted(out)


def _moved_stretches(cut: np.ndarray, later: tuple[np.ndarray, ...], earlier: tuple[np.ndarray, ...]) -> np.ndarray:
    """Start, end and shift of the stretches whose ``passages`` are shared but not wholly cut yet.

    The shift leads to the place in the earlier document.  Overlapping passages with the same
    one make one stretch.
    """
    starts, ends, keys = later
    uncut = np.concatenate([np.zeros(1, np.int64), np.cumsum(~cut)])
    known, first = np.unique(earlier[2], return_index=True)
    left = np.flatnonzero((uncut[ends] > uncut[starts]) & np.isin(keys, known))
    starts, ends = starts[left], ends[left]
    shifts = earlier[0][first[np.searchsorted(known, keys[left])]] - starts
    order = np.lexsort((ends, starts, shifts))
    starts, ends, shifts = starts[order], ends[order], shifts[order]
    opens = np.ones(len(order), bool)
    opens[1:] = (shifts[1:] != shifts[:-1]) | (starts[1:] > ends[:-1])
    return np.stack([starts[opens], ends[np.roll(opens, -1)], shifts[opens]], axis=1)


def shared_blocks(later: np.ndarray, words: np.ndarray, earlier: np.ndarray, words_before: np.ndarray, min_words: int) -> np.ndarray:
    """Positions of the later document's lines in runs of at least ``min_words`` words that the earlier one has."""
    cut = np.zeros(len(later), bool)

    def align(start: int, end: int, start_before: int, end_before: int) -> None:
        pairs = np.array(patience_pairs(later[start:end].tolist(), earlier[start_before:end_before].tolist()), np.int64).reshape(-1, 2)
        if len(pairs):
            lines = pairs[:, 0] + start
            blocks = np.flatnonzero(np.concatenate([[True], (np.diff(pairs, axis=0) != 1).any(axis=1)]))
            enough = np.add.reduceat(words[lines], blocks) >= min_words
            cut[lines[np.repeat(enough, np.diff(np.append(blocks, len(lines))))]] = True

    align(0, len(later), 0, len(earlier))
    for start, end, shift in _moved_stretches(cut, passages(later, words, min_words), passages(earlier, words_before, min_words)).tolist():
        if not cut[start:end].all():
            align(start, end, start + shift, end + shift)
    return np.flatnonzero(cut).astype(np.int32)


def _align(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*batch.columns[1:], strict=True)
            cut = [shared_blocks(*(x.values.to_numpy(zero_copy_only=False) for x in row), min_words) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cut, pa.list_(pa.int32()))], ["later", "cut"])

    return run


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, whether each line up to the last cut one is cut."""
    for batch in batches:
        marks = []
        for cut in batch.column(1):
            lines = cut.values.to_numpy(zero_copy_only=False)
            marks.append(np.bincount(lines) > 0)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.list_(pa.bool_()))], ["later", "cut"])


def _columns(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)


def cut_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and the new column ``cut_words``.

    All other columns stay (one named ``cut_words`` is replaced).  Lines are compared as
    they are; those without words join blocks but don't start one.  Null ids count as
    latest.  Rows equal in ``doc_id`` and ``text`` count as one document and are treated
    alike.  A null text stays null; a copy may end up empty.  An empty table stays empty.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_id"))
    count_words = lambda line: F.size(F.array_remove(F.split(line, r"[\x20\x09-\x0D]+"), ""))
    lines = F.split("text", "\n")
    split = (
        documents.where("text IS NOT NULL")
        .select(order.alias("doc"), lines.alias("lines"))
        .select("doc", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"), F.transform("lines", count_words).alias("words"))
        .where(F.aggregate("words", F.lit(0), lambda a, b: a + b) >= min_words)
        .dropDuplicates(["doc"])
    )
    hashed = checkpoint(split.mapInArrow(_find_keys(min_words), f"{_columns(split)}, keys array<long>"))
    each = hashed.select("doc", F.explode("keys").alias("key"))
    holders = each.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("final")).where("first < final").drop("final")
    pairs = each.join(holders, "key").where("first < doc").select(F.col("doc").alias("later"), F.col("first").alias("earlier")).distinct()
    aligned = (
        pairs.join(hashed.withColumnRenamed("doc", "later"), "later")
        .join(hashed.select(F.col("doc").alias("earlier"), F.col("lines").alias("before"), F.col("words").alias("words_before")), "earlier")
        .select("later", "lines", "words", "before", "words_before")
        .mapInArrow(_align(min_words), f"later {hashed.schema['doc'].dataType.simpleString()}, cut array<int>")
    )
    cuts = aligned.where("size(cut) > 0").groupBy("later").agg(F.flatten(F.collect_list("cut")).alias("cut"))
    cuts = cuts.mapInArrow(_mark, f"later {hashed.schema['doc'].dataType.simpleString()}, cut array<boolean>")
    cuts = cuts.select(F.col("later.id").alias("__id"), F.col("later.text_id").alias("__text_id"), F.col("cut").alias("__cut"))

    kept = [c for c in documents.columns if c != "cut_words"]
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__text_id"))
    left = F.array_join(F.zip_with(lines, "__cut", lambda x, cut: F.when(cut, None).otherwise(x)), "\n")  # without nulls
    gone = F.array_join(F.zip_with(lines, "__cut", lambda x, cut: F.when(cut, x)), "\n")
    has_cut = F.col("__cut").isNotNull()
    joined = documents.select(*kept).join(cuts, same, "left")
    return joined.select(
        *[F.when(has_cut, left).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in kept],
        F.when(has_cut, count_words(gone)).otherwise(0).alias("cut_words"),
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages of 50 or more words that an earlier one has."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeated_passages(docs)
