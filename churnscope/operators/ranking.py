"""Exact global ranks, running totals and percentiles without a one-task window.

A window ordered over a whole table (``row_number() OVER (ORDER BY ...)``)
runs in a single task.  Here the table is range-partitioned on the order key,
materialised once in the shared checkpoint folder so every pass sees the same
partitions, totalled per partition, and the partition offsets (one small row
per partition and group) are broadcast back.  Positions inside a partition
come from a window partitioned by the partition id, which spreads the work
evenly over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import checkpoint, shuffle_partitions, stored

# A side is broadcast only when it is known to have at most this many rows.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` after checking that its row count is within ``limit``.

    The table is materialised first so the count and the join read the same
    rows; above the limit it is joined as an ordinary shuffled side.
    """
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= limit else df


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    sum_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_pos`` (1-based position within the group in ``order``), ``_n``
    (rows in the group) and an inclusive running sum ``_cum_<c>`` for every
    column in ``sum_cols``.

    ``order`` must be a total order within each group (end it with a key) so
    positions are deterministic.  Groups should be few (cutoffs, metrics,
    strategies); customers are the rows, never the groups.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    order_cols = _order_cols(order)
    parts = num_partitions or max(1, shuffle_partitions(spark))
    ranged = df.repartitionByRange(parts, *[F.col(g) for g in group_cols], *order_cols).withColumn(
        "_pid", F.spark_partition_id()
    )
    ranged = stored(ranged)

    # One row per (partition, group) pair: at most partitions + groups - 1 rows,
    # so the totals are read to the driver and the offsets broadcast back.
    totals = (
        ranged.groupBy("_pid", *group_cols)
        .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sum_cols])
        .toPandas()
    )
    offsets = _offsets(spark, totals, ranged.schema, group_cols, sum_cols)

    local = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.withColumn("_lpos", F.row_number().over(local))
    for c in sum_cols:
        out = out.withColumn(f"_lcum_{c}", F.sum(c).over(running))
    out = out.join(F.broadcast(offsets), on=["_pid", *group_cols], how="left")
    out = out.withColumn("_pos", (F.col("_off_n") + F.col("_lpos")).cast("long"))
    for c in sum_cols:
        out = out.withColumn(f"_cum_{c}", F.col(f"_off_{c}") + F.col(f"_lcum_{c}"))
    drop = ["_pid", "_lpos", "_off_n"] + [f"_off_{c}" for c in sum_cols] + [f"_lcum_{c}" for c in sum_cols]
    return out.drop(*drop)


def _offsets(spark, totals, schema, group_cols: list[str], sum_cols: Sequence[str]) -> DataFrame:
    """Exclusive running totals of the per-partition counts and sums, per group."""
    import pandas as pd
    from pyspark.sql.types import LongType, StructField, StructType

    key_fields = [schema[g] for g in group_cols]
    fields = [StructField("_pid", LongType())] + [StructField(f.name, f.dataType) for f in key_fields]
    fields += [StructField("_off_n", LongType()), StructField("_n", LongType())] + [StructField(f"_off_{c}", schema[c].dataType) for c in sum_cols]
    if totals.empty:
        return spark.createDataFrame([], StructType(fields))
    totals = totals.sort_values(["_pid"]).reset_index(drop=True)
    if group_cols:
        grouped = totals.groupby(group_cols, dropna=False, sort=False)
        off_n = grouped["_n"].cumsum() - totals["_n"]
        grp_n = grouped["_n"].transform("sum")
        offs = {c: grouped[f"_s_{c}"].cumsum() - totals[f"_s_{c}"] for c in sum_cols}
    else:
        off_n = totals["_n"].cumsum() - totals["_n"]
        grp_n = pd.Series([totals["_n"].sum()] * len(totals))
        offs = {c: totals[f"_s_{c}"].cumsum() - totals[f"_s_{c}"] for c in sum_cols}
    out = pd.DataFrame({"_pid": totals["_pid"].astype("int64")})
    for g in group_cols:
        out[g] = totals[g]
    out["_off_n"] = off_n.astype("int64")
    out["_n"] = grp_n.astype("int64")
    for c in sum_cols:
        out[f"_off_{c}"] = offs[c]
    rows = [tuple(None if pd.isna(v) else (v.item() if hasattr(v, "item") else v) for v in r) for r in out.itertuples(index=False)]
    return spark.createDataFrame(rows, StructType(fields))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    discrete: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles per group (position ``p * (n - 1)``).

    Returns the group columns and ``q0, q1, ...`` in the order of ``probs``,
    null for a group without values.  Nulls are ignored.  With ``weight``, a row stands
    for that many equal ones.

    ``discrete=True`` is for columns with few distinct values (day counts): the
    values are counted first and Spark's exact ``percentile`` with a frequency
    runs on that small histogram.  Otherwise the histogram of distinct values is
    ranked with :func:`running_totals` and the order statistics are picked by
    position, so no task ever holds a whole column.
    """
    group_cols = list(group_cols)
    hist = (
        df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col).cast("double")))
        .groupBy(*group_cols, value_col)
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_cnt"))
    )
    if discrete:
        ps = F.array(*[F.lit(float(p)) for p in probs])
        agg = hist.groupBy(*group_cols).agg(
            F.percentile(F.col(value_col).cast("double"), ps, F.col("_cnt")).alias("_qs")
        )
        return agg.select(*group_cols, *[F.col("_qs")[i].alias(f"q{i}") for i in range(len(probs))])

    ranked = running_totals(hist, group_cols, [value_col], ["_cnt"])
    # From the stored ranks, so that the values are counted once.
    n = ranked.groupBy(*group_cols).agg(F.max("_cum__cnt").alias("_n"))
    prob_rows = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)]
    )
    needs = n.select(*group_cols, "_n", F.explode(prob_rows).alias("_q")).select(
        *group_cols,
        F.col("_q.i").alias("_i"),
        (F.col("_q.p") * (F.col("_n") - 1)).alias("_h"),
    )
    needs = needs.select(
        *group_cols,
        "_i",
        "_h",
        F.floor("_h").cast("long").alias("_lo"),
        F.ceil("_h").cast("long").alias("_hi"),
    )
    positions = needs.select(
        *[F.col(g).alias(f"_p_{g}") for g in group_cols],
        "_i",
        "_h",
        "_lo",
        F.explode(F.array("_lo", "_hi")).alias("_k"),
    ).distinct()
    # Groups x probabilities x 2 rows; the groups are few by contract of the caller.
    positions = bounded_broadcast(positions)
    cands = ranked.select(
        *[F.col(g).alias(f"_r_{g}") for g in group_cols],
        F.col(value_col).cast("double").alias("_v"),
        "_cnt",
        "_cum__cnt",
    )
    # The row with 0-based position k holds the value whose cumulative span covers k.
    cond = [F.col(f"_r_{g}").eqNullSafe(F.col(f"_p_{g}")) for g in group_cols] + [
        F.col("_cum__cnt") - F.col("_cnt") <= F.col("_k"),
        F.col("_k") < F.col("_cum__cnt"),
    ]
    hits = positions.join(cands, cond, "inner").select(
        *[F.col(f"_p_{g}").alias(g) for g in group_cols], "_i", "_h", "_lo", "_k", "_v"
    )
    q = hits.groupBy(*group_cols, "_i", "_h", "_lo").agg(
        F.min_by("_v", "_k").alias("_vlo"), F.max_by("_v", "_k").alias("_vhi")
    )
    q = q.withColumn("_val", F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
    wide = q.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_val"))).alias(f"q{i}") for i in range(len(probs))]
    )
    return wide


def global_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """``_pos`` within group plus ``_n``, the group's row count."""
    return running_totals(df, group_cols, order)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    The single row is broadcast and matched on a constant key.
    """
    key = "_one"
    return df.withColumn(key, F.lit(1)).join(
        F.broadcast(one_row.withColumn(key, F.lit(1))), key, "inner"
    ).drop(key)
