"""Profiling: null counts, descriptive statistics, distributions and correlations.

Every statistic is one aggregation (or one per group); exact quantiles go
through :mod:`churnscope.operators.ranking` so no task holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from churnscope.functions.columns import safe_div
from churnscope.operators.ranking import attach_scalars, exact_quantiles, running_totals

QUARTILES = (0.25, 0.5, 0.75)
GAP_PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def _missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    cond = F.col(name).isNull()
    if isinstance(dtype, (DoubleType, FloatType)):
        cond = cond | F.isnan(name)
    return cond


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls (NaN counts as missing) and null share per column of each table."""
    out = None
    for table, df in tables.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(_missing(df, c)).alias(c) for c in df.columns],
        )
        long = agg.select(
            F.lit(table).alias("table_name"),
            F.col("_rows").alias("rows"),
            F.explode(
                F.array(
                    *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in df.columns]
                )
            ).alias("c"),
        ).select(
            "table_name",
            "c.column_name",
            "rows",
            "c.nulls",
            (F.lit(100.0) * safe_div("c.nulls", "rows")).alias("null_pct"),
        )
        out = long if out is None else out.unionByName(long)
    return out


def _stack(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("double").alias("value"),
    )


def numeric_summary(columns: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per (table, column).

    ``columns`` lists ``(table_name, column_name, df)``.
    """
    stacked = None
    for table, column, df in columns:
        part = _stack(df, table, column)
        stacked = part if stacked is None else stacked.unionByName(part)
    stacked = stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))
    keys = ["table_name", "column_name"]
    basic = stacked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(stacked, keys, "value", QUARTILES)
    return basic.join(qs, keys, "left").select(
        *keys,
        "count",
        "mean",
        "std",
        "min",
        F.col("q0").alias("q25"),
        F.col("q1").alias("q50"),
        F.col("q2").alias("q75"),
        "max",
    )


def _rows(df: DataFrame) -> Column:
    """How many values a row of ``df`` stands for: its column ``rows``, or 1."""
    return F.col("rows") if "rows" in df.columns else F.lit(1)


def percentiles(
    columns: Sequence[tuple[str, DataFrame, bool]], probs: Sequence[float] = GAP_PERCENTILES
) -> DataFrame:
    """Exact interpolated percentiles; ``columns`` lists ``(name, df, discrete)``.

    Each ``df`` has the values in a column of the same name, and may have ``rows``, how often
    each occurs.
    """
    out = None
    for name, df, discrete in columns:
        vals = df.select(F.col(name).cast("double").alias("value"), _rows(df).alias("_w")).withColumn("column_name", F.lit(name))
        q = exact_quantiles(vals, ["column_name"], "value", probs, discrete=discrete, weight="_w")
        long = q.select(
            "column_name",
            F.explode(
                F.array(
                    *[F.struct(F.lit(float(p)).alias("p"), F.col(f"q{i}").alias("value")) for i, p in enumerate(probs)]
                )
            ).alias("x"),
        ).select("column_name", "x.p", "x.value")
        out = long if out is None else out.unionByName(long)
    return out


def approx_percentiles(
    columns: Sequence[tuple[str, DataFrame]],
    probs: Sequence[float] = GAP_PERCENTILES,
    relative_error: float = 0.001,
) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch) with a stated rank error.

    ``percentile_approx`` returns an actual value whose rank is within
    ``relative_error * n`` of ``p * n``; accuracy is ``1 / relative_error``.
    """
    accuracy = int(round(1.0 / relative_error))
    out = None
    for name, df in columns:
        q = df.agg(
            F.percentile_approx(
                F.col(name).cast("double"), [float(p) for p in probs], accuracy
            ).alias("qs")
        )
        long = q.select(
            F.lit(name).alias("column_name"),
            F.explode(
                F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col("qs")[i].alias("value")) for i, p in enumerate(probs)])
            ).alias("x"),
        ).select("column_name", "x.p", "x.value")
        out = long if out is None else out.unionByName(long)
    return out


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram over [min, max]; the last bin includes the maximum.

    All ``bins`` rows are returned, empty ones included.  With min = max there
    is one bin with lo = hi and a null density.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = vals.agg(F.min("v").alias("lo_"), F.max("v").alias("hi_"), F.count(F.lit(1)).alias("n_"))
    stats = stats.withColumn(
        "nb_", F.when(F.col("lo_") == F.col("hi_"), F.lit(1)).otherwise(F.lit(bins))
    ).withColumn("w_", (F.col("hi_") - F.col("lo_")) / F.col("nb_"))
    binned = attach_scalars(vals, stats).select(
        F.when(F.col("w_") == 0, F.lit(1))
        .otherwise(F.least(F.floor((F.col("v") - F.col("lo_")) / F.col("w_")).cast("int") + 1, F.col("nb_")))
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.col("nb_"))).alias("bin")).where(
        F.col("n_") > 0
    )
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.lit(column).alias("column_name"),
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo_") + (F.col("bin") - 1) * F.col("w_")).alias("lo"),
            F.when(F.col("bin") == F.col("nb_"), F.col("hi_"))
            .otherwise(F.col("lo_") + F.col("bin") * F.col("w_"))
            .alias("hi"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.when(F.col("w_") == 0, F.lit(None).cast("double"))
            .otherwise(F.coalesce("count", F.lit(0)) / (F.col("n_") * F.col("w_")))
            .alias("density"),
        )
    )


def threshold_coverage(measures: Sequence[tuple[str, DataFrame, str, Sequence[int]]]) -> DataFrame:
    """Count and share of non-null values at or below each threshold.

    ``measures`` lists ``(measure, df, column, thresholds)``; a column ``rows`` says how often
    each value occurs.
    """
    out = None
    for measure, df, column, thresholds in measures:
        v = F.col(column)
        times = lambda condition, rows=_rows(df): F.coalesce(F.sum(F.when(condition, rows)), F.lit(0))
        agg = df.agg(times(v.isNotNull()).alias("_n"), *[times(v <= t).alias(f"t{t}") for t in thresholds])
        long = agg.select(
            F.lit(measure).alias("measure"),
            "_n",
            F.explode(
                F.array(*[F.struct(F.lit(int(t)).alias("threshold"), F.col(f"t{t}").alias("count")) for t in thresholds])
            ).alias("x"),
        ).select(
            "measure",
            "x.threshold",
            F.col("x.count").cast("bigint").alias("count"),
            (F.lit(100.0) * safe_div("x.count", "_n")).alias("pct"),
        )
        out = long if out is None else out.unionByName(long)
    return out


def ecdf(gaps: DataFrame, column: str = "gap") -> DataFrame:
    """Share of values at or below each distinct value.

    Values are counted first, so the running sum runs over the distinct values
    only (few for day gaps) and is computed with distributed running totals.
    """
    counts = gaps.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum(_rows(gaps)).alias("count"))
    ranked = running_totals(counts, [], [column], ["count"])
    total = counts.agg(F.sum("count").alias("_total"))
    return attach_scalars(ranked, total).select(
        F.col(column).cast("int").alias(column),
        F.col("count").cast("bigint").alias("count"),
        F.col("_cum_count").cast("bigint").alias("cumulative_count"),
        (F.col("_cum_count") / F.col("_total")).alias("share"),
    )


def guarded_corr(a: str | Column, b: str | Column) -> Column:
    """Sample Pearson correlation; null when fewer than two rows or a column is constant."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    sa, sb = F.stddev_samp(a), F.stddev_samp(b)
    return F.when((F.count(a) < 2) | (sa == 0) | (sb == 0), F.lit(None).cast("double")).otherwise(
        F.try_divide(F.covar_samp(a, b), sa * sb)
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per pair: rows used (both non-null) and the guarded correlation."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        ca = F.when(both, F.col(a).cast("double"))
        cb = F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"), guarded_corr(ca, cb).alias(f"c{i}")]
    agg = df.agg(*aggs)
    return agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("column_a"),
                        F.lit(b).alias("column_b"),
                        F.col(f"n{i}").cast("bigint").alias("n"),
                        F.col(f"c{i}").alias("corr"),
                    )
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        ).alias("x")
    ).select("x.*")


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count and share per distinct value; null is a value of its own."""
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_total"))
    return attach_scalars(counts, total).select(
        "value", F.col("count").cast("bigint").alias("count"), (F.col("count") / F.col("_total")).alias("share")
    )


def box_stats(df: DataFrame, group_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group and column."""
    stacked = None
    for c in value_cols:
        part = df.select(
            F.col(group_col).alias("grp"), F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    stacked = stacked.where(F.col("grp").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    keys = ["grp", "column_name"]
    qs = exact_quantiles(stacked, keys, "value", QUARTILES).select(
        *keys, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "lo_fence", F.col("q1") - 1.5 * F.col("iqr")
    ).withColumn("hi_fence", F.col("q3") + 1.5 * F.col("iqr"))
    joined = stacked.join(F.broadcast(qs), keys, "inner")
    stats = joined.groupBy(*keys, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence"))).alias("outliers"),
    )
    return stats.select(
        F.col("grp").cast("string").alias(group_col),
        "column_name",
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def cap_at_quantile(df: DataFrame, key: str, col_a: str, col_b: str, q: float = 0.95) -> DataFrame:
    """Cap two columns at the smaller of their exact ``q`` quantiles."""
    stacked = df.select(F.lit(col_a).alias("c"), F.col(col_a).cast("double").alias("v")).unionByName(
        df.select(F.lit(col_b).alias("c"), F.col(col_b).cast("double").alias("v"))
    )
    caps = exact_quantiles(stacked, ["c"], "v", [q]).agg(F.min("q0").alias("cap"))
    out = attach_scalars(df, caps)

    def capped(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(
            F.least(F.col(c).cast("double"), F.col("cap"))
        )
    return out.select(
        key, capped(col_a).alias(f"{col_a}_capped"), capped(col_b).alias(f"{col_b}_capped"), "cap"
    )


def monthly_activity(valid: DataFrame) -> DataFrame:
    """Distinct buyers, purchases and net revenue per calendar month."""
    return (
        valid.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month"))
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            F.count(F.lit(1)).alias("purchases"),
            F.sum("amount").alias("revenue"),
        )
    )


def approx_monthly_buyers(valid: DataFrame, log_size: int = 14) -> DataFrame:
    """Approximate distinct buyers per month, with exact purchase counts and revenue.

    A sketch of at most ``2 ** log_size`` registers per month counts buyers without a
    shuffle of their ids; small months are exact.
    """
    return valid.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)).alias("approx_buyers"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("revenue"),
    )
