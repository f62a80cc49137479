"""Rows counted in bins of many columns at once, in NumPy.

A column's bins alternate: bins with odd numbers hold one value each, the others what lies between.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Executors may not have this package installed: ship this module's code with
# the Python functions that Spark runs in tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def significant(x: np.ndarray, digits: int = 11) -> np.ndarray:
    """``x`` cut to ``digits`` significant digits, by the rule of :func:`churnscope.functions.columns.significant`."""
    found = np.array(x, dtype=float)
    usual = np.isfinite(found) & (found != 0)
    v = found[usual]
    steps = 10.0 ** np.minimum(290, digits - 1 - np.floor(np.log10(np.abs(v))))
    found[usual] = np.floor(v * steps + 1 / np.pi) / steps
    return found


def bin_starts(values: Sequence[float]) -> np.ndarray:
    """Where bins 1, 2, ... begin, so that each of ``values`` has a bin of its own."""
    own = np.unique(significant(np.asarray(values, dtype=float)))
    own = own[np.isfinite(own)]
    return np.column_stack([own, np.nextafter(own, np.inf)]).ravel()


def bin_counts(starts: Mapping[str, np.ndarray], side: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function from rows to their numbers by column and bin, where ``side`` is 0 and where it is 1."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {c: np.zeros((len(s) + 1) * 2, dtype=np.int64) for c, s in starts.items()}
        for rows in batches:
            sides = rows[side].to_numpy()
            for c, s in starts.items():
                place = np.searchsorted(s, significant(rows[c].to_numpy()), "right")
                totals[c] += np.bincount(place * 2 + sides, minlength=len(totals[c]))
        for c, total in totals.items():
            pairs = total.reshape(-1, 2)
            used = np.flatnonzero(pairs.any(axis=1))
            yield pd.DataFrame({"feature": c, "bin": used, "n0": pairs[used, 0], "n1": pairs[used, 1]})

    return count


def values_in_bins(
    starts: Mapping[str, np.ndarray], chosen: Mapping[str, Sequence[int]], side: str
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function from rows to the single values that lie in the ``chosen`` bins of each column."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sides = rows[side].to_numpy()
            for c, numbers in chosen.items():
                x = significant(rows[c].to_numpy())
                place = np.searchsorted(starts[c], x, "right")
                inside = np.isin(place, numbers)
                yield pd.DataFrame({"feature": c, "bin": place[inside], "value": x[inside], "n0": 1 - sides[inside], "n1": sides[inside]})

    return find
