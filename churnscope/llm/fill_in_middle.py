"""Turn texts into fill-in-the-middle training examples.

A text is cut twice between its units (runs of ASCII letters, and every other character by
itself), and its middle is moved to the end, behind markers.  Where the cuts lie comes
from a wavelet matrix over the characters' classes: ranks of the classes that begin a unit
add up to the units before any place, and bisection on these sums finds the place of a
cut.  One matrix serves many texts at once and takes about a third of a byte per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.words import slices, text_bytes

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

#: Classes of the UTF-8 bytes of a text.
LATER_LETTER, CONTINUATION, FIRST_LETTER, OTHER = range(4)

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True


class Bits:
    """A bit string that counts its ones before any place in constant time."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletMatrix:
    """Counts of each class before any place of a sequence of classes 0 to 3."""

    def __init__(self, classes: np.ndarray):
        high = classes >= 2
        self.high = Bits(high)
        self.low = Bits(np.concatenate([classes[~high], classes[high]]) & 1)
        self.zeros = len(classes) - int(high.sum())

    def rank(self, kind: int, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` places hold ``kind``."""
        ones = self.high.ones(at)
        first = self.zeros if kind >= 2 else 0
        low = self.low.ones(first + (ones if kind >= 2 else at - ones)) - self.low.ones(np.int64(first))
        return low if kind & 1 else (ones if kind >= 2 else at - ones) - low

    def units(self, at: np.ndarray) -> np.ndarray:
        """Units that begin before ``at``."""
        return self.rank(FIRST_LETTER, at) + self.rank(OTHER, at)

    def place(self, unit: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where, from ``low`` to ``high``, the unit with so many units before it begins; ``high`` if nowhere."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            far = self.units(middle + open_) > unit
            high = np.where(open_ & far, middle, high)
            low = np.where(open_ & ~far, middle + 1, low)
        return low


def classes_of(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of every byte; each text begins afresh."""
    letter = _IS_LETTER[data]
    later = np.zeros(len(data), bool)
    later[1:] = letter[1:] & letter[:-1]
    later[ends[:-1][ends[:-1] < len(data)]] = False
    classes = np.where(letter, FIRST_LETTER, OTHER).astype(np.uint8)
    classes[later] = LATER_LETTER
    classes[(data & 0xC0) == 0x80] = CONTINUATION
    return classes


def cut_texts(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """For each text its units, the characters of prefix and middle, and the three parts' bounds in bytes."""
    data, ends = text_bytes(texts)
    matrix = WaveletMatrix(classes_of(data, ends))
    start, end = ends[:-1], ends[1:]
    before = matrix.units(start)
    n = matrix.units(end) - before
    cuts = np.sort(np.stack([draw % (n + 1) for draw in draws]), axis=0)
    first, second = (matrix.place(before + cut, start, end) for cut in cuts)
    characters = lambda a, b: (b - a) - (matrix.rank(CONTINUATION, b) - matrix.rank(CONTINUATION, a))
    return n, characters(start, first), characters(first, second), start, first, second, end


def _draw(i: int, seed: int) -> Column:
    """The ``i``-th 32-bit number of a document's hash."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    documents: DataFrame, rate: float = 0.9, suffix_first: float = 0.2, seed: int = 1, markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every row.

    A share ``rate`` of the texts is rearranged: a share ``suffix_first`` of them as suffix,
    prefix, middle (``form`` spm), the others as prefix, suffix, middle (psm).  All other
    texts stay as they are (plain), as do null and empty ones and those that hold a marker;
    they have no lengths of parts.  A null text gives an empty output.  All choices follow
    from ``seed`` and ``doc_id`` alone, so copies of a row get the same cuts; null ids share
    one choice.  An empty table gives no rows, and other columns are not read.
    """
    if any(a.startswith(b[k:]) for a in markers for b in markers for k in range(len(b)) if k or a is not b):
        raise ValueError("markers must not overlap each other")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    has_marker = F.lit(False)
    for marker in markers:
        has_marker = has_marker | F.col("text").contains(marker)
    plain = (F.col("text") == "") | has_marker | (_draw(2, seed) % 100 >= round(100 * rate))
    form = F.when(plain, "plain").when(_draw(3, seed) % 100 < round(100 * suffix_first), "spm").otherwise("psm")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", form.alias("form"), _draw(0, seed).alias("a"), _draw(1, seed).alias("b")
    )
    p, s, m = (marker.encode() for marker in markers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                forms = part.column(2).to_pylist()
                n, prefix, middle, *bounds = cut_texts(part.column(1), (part.column(3).to_numpy(), part.column(4).to_numpy()))
                data = text_bytes(part.column(1))[0].tobytes()
                outputs = []
                for kind, at, first, second, end in zip(forms, *(b.tolist() for b in bounds), strict=True):
                    if kind == "plain":
                        outputs.append(data[at:end])
                    elif kind == "psm":
                        outputs.append(b"".join([p, data[at:first], s, data[second:end], m, data[first:second]]))
                    else:
                        outputs.append(b"".join([s, data[second:end], p, data[at:first], m, data[first:second]]))
                whole = np.array([kind == "plain" for kind in forms], bool)
                columns = [part.column(0), pa.array(n), part.column(2), pa.array(prefix, mask=whole), pa.array(middle, mask=whole)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(outputs, pa.binary()).cast(pa.string())], names)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    names = [x.split()[0] for x in schema.split(", ")]
    return rows.mapInArrow(run, schema)


def restored(output: str, form: str, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text, from the columns ``output`` and ``form``."""
    parts = F.split(F.col(output), "|".join(rf"\Q{marker}\E" for marker in markers))
    order = F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
    return order.when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output))


def document_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of every document's training example and of the text restored from it."""
    found = fill_in_middle(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
