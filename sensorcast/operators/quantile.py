"""Exact quantiles of a column by successive histogram refinement.

Each round is one distributed aggregation into at most ``bins`` rows, so
the driver never holds more than that however many rows there are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lower_quantile(df: DataFrame, column: str, q: float, bins: int = 1024, max_rounds: int = 64):
    """The smallest value v with at least a share ``q`` of non-NULL values <= v.

    Returns None for no rows. Rows repeat with their multiplicity.
    """
    c = F.col(column)
    values = df.select(c.alias("v")).filter(F.col("v").isNotNull())
    total, lo, hi = values.agg(F.count(F.lit(1)), F.min("v"), F.max("v")).first()
    if not total:
        return None
    target = max(1, math.ceil(q * total - 1e-9))
    for _ in range(max_rounds):
        if lo == hi:
            return lo
        inside = values.filter((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        width = (hi - lo) / bins
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
        hist = inside.groupBy(b.alias("b")).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        seen = 0
        for row in sorted(hist.collect(), key=lambda r: r["b"]):
            if seen + row["n"] >= target:
                target -= seen
                lo, hi = row["lo"], row["hi"]
                break
            seen += row["n"]
    rest = (
        values.filter((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        .groupBy("v")
        .count()
        .orderBy("v")
        .collect()
    )
    for row in rest:
        if row["count"] >= target:
            return row["v"]
        target -= row["count"]
    return hi
