"""Statistics of customers' purchases in the periods before many cutoffs, in NumPy.

Spark gathers and sorts each customer's purchases; the functions here read the sorted rows
in Arrow batches and never hold more than one batch and one customer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Executors may not have this package installed: ship this module's code with
# the Python functions that Spark runs in tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIOD_SCHEMA = (
    "customer_id string, snapshot_date date, _last_day date, _returns boolean, frequency bigint, first_purchase date, "
    "last_purchase date, total_spent double, monetary double, std_transaction double, median_transaction double, "
    "recent_30d_frequency bigint, recent_30d_amount double, previous_30d_frequency bigint, previous_30d_amount double, "
    "last_90d_frequency bigint, last_90d_amount double, mean_interval double, std_interval double, min_interval double, "
    "max_interval double, last_interval double"
)


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def _codes(ids: pa.Array) -> np.ndarray:
    return ids.dictionary_encode(null_encoding="encode").indices.to_numpy()


def whole_customers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, sorted by ``customer_id``, cut so that no customer is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["customer_id"]
        last = int(_starts(_codes(ids))[-1])
        if held and not last and ids[0].as_py() == held[0]["customer_id"][0].as_py():
            held.append(batch)
            continue
        if held or last:
            yield pa.concat_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.concat_batches(held)


def period_statistics(rows: pa.RecordBatch, cutoffs: Sequence[int], history: int, horizon: int) -> Iterator[pa.RecordBatch]:
    """One row per customer with history at each cutoff (in days since 1970), in ``PERIOD_SCHEMA``.

    ``rows`` are sorted by ``customer_id`` and ``day``.  A row stands for ``n`` purchase lines of
    one day with their ``total`` and squared deviations ``spread``; ``amount`` is null for more
    than one.  Gaps run over the lines in date order, with 0 between lines of the same day.
    """
    day = rows["day"].cast(pa.int32()).to_numpy().astype(np.int64)
    lines, total, spread, amount = (rows[c].to_numpy(zero_copy_only=False) for c in ("n", "total", "spread", "amount"))
    first_row = _starts(_codes(rows["customer_id"]))
    customer = np.repeat(np.arange(len(first_row)), np.diff(first_row, append=len(day)))
    last_day = day[np.append(first_row[1:], len(day)) - 1]
    for cutoff in cutoffs:
        h = np.flatnonzero((day >= cutoff - history) & (day < cutoff))
        if not len(h):
            continue
        begin = _starts(customer[h])
        size = np.diff(begin, append=len(h))
        end, group, who = begin + size - 1, np.repeat(np.arange(len(begin)), size), customer[h][begin]
        d, n, x = day[h], lines[h], total[h]

        def sums(values, chosen=slice(None)):
            return np.bincount(group[chosen], weights=values[chosen], minlength=len(begin)).astype(float)

        count, spent = sums(n).astype(np.int64), sums(x)
        mean, several, others = spent / count, count > 1, np.maximum(count - 1, 1)
        deviation = np.sqrt(sums(spread[h] + n * (x / n - mean[group]) ** 2) / others)
        # Sorted amounts of each customer; missing ones come last.
        a = amount[h][np.lexsort((amount[h], group))]
        span = d[end] - d[begin]
        gaps = np.diff(d, prepend=d[0])
        gaps[begin] = 0
        inner = gaps.copy()
        inner[begin] = np.iinfo(np.int64).max
        squares = sums(gaps * gaps).astype(np.int64)
        recent, before, quarter = d >= cutoff - 30, (d >= cutoff - 60) & (d < cutoff - 30), d >= cutoff - 90
        later = np.bincount(customer[(day >= cutoff) & (day < cutoff + horizon)], minlength=len(first_row))
        dates = [np.full(len(begin), cutoff), last_day[who], d[begin], d[end]]
        snapshot, last, first_purchase, last_purchase = (pa.array(v.astype(np.int32)).cast(pa.date32()) for v in dates)
        found = {
            "customer_id": rows["customer_id"].take(pa.array(first_row[who])),
            "snapshot_date": snapshot,
            "_last_day": last,
            "_returns": later[who] > 0,
            "frequency": count,
            "first_purchase": first_purchase,
            "last_purchase": last_purchase,
            "total_spent": spent,
            "monetary": mean,
            # Equal amounts have no deviation, whatever the rounding of their mean.
            "std_transaction": np.where(several & (a[begin] != a[end]), deviation, 0.0),
            "median_transaction": pa.array((a[begin + (size - 1) // 2] + a[begin + size // 2]) / 2, mask=np.isnan(a[end])),
            "recent_30d_frequency": sums(n, recent).astype(np.int64),
            "recent_30d_amount": sums(x, recent),
            "previous_30d_frequency": sums(n, before).astype(np.int64),
            "previous_30d_amount": sums(x, before),
            "last_90d_frequency": sums(n, quarter).astype(np.int64),
            "last_90d_amount": sums(x, quarter),
            "mean_interval": np.where(several, span / others, 0.0),
            # The whole numbers before the division leave no rounding error for equal gaps.
            "std_interval": np.where(several, np.sqrt((squares * others - span * span * several) / others / others), 0.0),
            "min_interval": np.where(several & (count == size), np.minimum.reduceat(inner, begin), 0).astype(float),
            "max_interval": np.maximum.reduceat(gaps, begin).astype(float),
            "last_interval": np.where(several & (n[end] == 1), gaps[end], 0).astype(float),
        }
        yield pa.RecordBatch.from_pydict({name: v if isinstance(v, pa.Array) else pa.array(v) for name, v in found.items()})
