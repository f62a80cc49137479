"""Column expressions shared by the operators.

All of these are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-6

# RFM segment names by recency score (rows) and frequency score (columns).
SEGMENT_CHAMPIONS = "Champions"
SEGMENT_LOYAL = "Loyal"
SEGMENT_PROMISING = "Promising"
SEGMENT_POTENTIAL = "Potential Loyalist"
SEGMENT_NEW = "New Customers"
SEGMENT_AT_RISK = "At Risk"
SEGMENT_ABOUT_TO_SLEEP = "About to Sleep"
SEGMENT_CANNOT_LOSE = "Cannot Lose Them"
SEGMENT_HIBERNATING = "Hibernating"

# The four segments of customers whose recency score is 2 or lower.
AT_RISK_SEGMENTS = [SEGMENT_ABOUT_TO_SLEEP, SEGMENT_AT_RISK, SEGMENT_HIBERNATING, SEGMENT_CANNOT_LOSE]

# Churn-probability bands: thresholds and the two spellings of each band.
RISK_THRESHOLDS = (0.3, 0.5, 0.7)
RISK_SEGMENTS = ["Low Risk", "Medium Risk", "High Risk", "Critical Risk"]
RISK_LEVELS = ["low_risk", "medium_risk", "high_risk", "critical_risk"]

# P(alive) bands, right-closed: [0, 0.3], (0.3, 0.5], (0.5, 0.7], (0.7, 1].
P_ALIVE_BANDS = ["Critical", "High", "Medium", "Low"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_div(num: str | Column, den: str | Column) -> Column:
    """Floating division with IEEE results on a zero divisor (±inf or NaN).

    ANSI mode raises on division by zero; pandas arithmetic gives infinities,
    which the feature definitions rely on before the model matrix cleans them.
    """
    n, d = col_(num).cast("double"), col_(den).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that gives null on a zero divisor."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    return F.lit(100.0) * safe_div(num, den)


def finite_or_zero(c: str | Column) -> Column:
    """Null, NaN and ±infinity become 0; other values are unchanged."""
    x = col_(c).cast("double")
    return (
        F.when(x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf")), F.lit(0.0))
        .otherwise(x)
    )


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half up in decimal places: ``floor(x * 10^k + 0.5) / 10^k``."""
    scale = float(10**places)
    return F.floor(col_(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def significant(c: str | Column, digits: int = 11) -> Column:
    """``c`` cut to ``digits`` significant digits, so that values apart only by rounding error become equal.

    Cuts lie a fraction of 1/pi above each step, where no decimal and no simple fraction falls.
    """
    x = col_(c).cast("double")
    steps = F.pow(F.lit(10.0), F.least(F.lit(290), F.lit(digits - 1) - F.floor(F.log10(F.abs(x)))))
    return F.when(x == 0, F.lit(0.0)).when(F.abs(x) < float("inf"), F.floor(x * steps + F.lit(0.3183098861837907)) / steps).otherwise(x)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(col_(later), col_(earlier))


def quintile_bucket(k: str | Column, n: str | Column) -> Column:
    """Quintile of ascending rank ``k`` among ``n``: ``max(1, ceil(5(k-1)/(n-1)))``.

    Integer arithmetic; equals pandas ``qcut`` on first-come ranks, and gives 1
    when ``n`` is 1.
    """
    k, n = col_(k).cast("long"), col_(n).cast("long")
    return (
        F.when(n <= 1, F.lit(1))
        .otherwise(F.greatest(F.lit(1).cast("long"), F.floor((F.lit(5) * (k - 1) + n - 2) / (n - 1))))
        .cast("int")
    )


def last_of_quintile(q: int, n: str | Column) -> Column:
    """The last rank among ``n`` whose :func:`quintile_bucket` is at most ``q``."""
    return F.floor(F.lit(q) * (col_(n).cast("long") - 1) / F.lit(5)) + 1


def rfm_segment(r: str | Column, f: str | Column) -> Column:
    """Segment from recency and frequency scores; null scores give null."""
    r, f = col_(r), col_(f)
    return (
        F.when(r.isNull() | f.isNull(), F.lit(None).cast("string"))
        .when((r >= 4) & (f >= 4), SEGMENT_CHAMPIONS)
        .when((r >= 4) & (f >= 2), SEGMENT_LOYAL)
        .when(r >= 4, SEGMENT_PROMISING)
        .when((r == 3) & (f >= 3), SEGMENT_POTENTIAL)
        .when(r == 3, SEGMENT_NEW)
        .when((r == 2) & (f >= 3), SEGMENT_AT_RISK)
        .when(r == 2, SEGMENT_ABOUT_TO_SLEEP)
        .when(f >= 3, SEGMENT_CANNOT_LOSE)
        .otherwise(SEGMENT_HIBERNATING)
    )


def is_high_value(score: str | Column) -> Column:
    s = col_(score)
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise((s >= 12).cast("int"))


def is_at_risk(segment: str | Column) -> Column:
    s = col_(segment)
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise(s.isin(*AT_RISK_SEGMENTS).cast("int"))


def risk_band(p: str | Column, names: list[str] = RISK_SEGMENTS) -> Column:
    """Low, Medium, High or Critical churn risk by strict ``<`` thresholds."""
    p = col_(p)
    t1, t2, t3 = RISK_THRESHOLDS
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < t1, names[0])
        .when(p < t2, names[1])
        .when(p < t3, names[2])
        .otherwise(names[3])
    )


def p_alive_band(p: str | Column) -> Column:
    """Right-closed P(alive) band; a probability of exactly 0 is Critical."""
    p = col_(p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p <= 0.3, P_ALIVE_BANDS[0])
        .when(p <= 0.5, P_ALIVE_BANDS[1])
        .when(p <= 0.7, P_ALIVE_BANDS[2])
        .otherwise(P_ALIVE_BANDS[3])
    )


# Fixed RFM thresholds for customers scored from their whole history: a score of
# 5, 4, 3 or 2 when the first threshold matches, else 1.
RECENCY_BELOW = (15, 30, 60, 90)
REPEATS_AT_LEAST = (10, 5, 3, 1)
MONETARY_AT_LEAST = (100, 50, 25, 10)


def threshold_score(c: str | Column, thresholds: tuple, below: bool) -> Column:
    c = col_(c)
    expr = None
    for score, t in zip((5, 4, 3, 2), thresholds):
        cond = c < t if below else c >= t
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr.otherwise(1).cast("int")


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
