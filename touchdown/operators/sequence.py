"""Scans along an ordering column that stay distributed.

A prefix maximum over messages in arrival order, or dense numbering of new
rows, looks like a job for one ordered window over everything, which would
put every row in one task. Here rows are cut into contiguous ranges of the
ordering column; each range is scanned on its own and a small table of
per-range results (one row per range, a fixed count) carries the running
value across ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 256


def _ranges(df: DataFrame, order_col: str, n_ranges: int, bounds: tuple | None = None) -> tuple[DataFrame, int]:
    """Add ``_rng``, the index of the equal-width range of ``order_col`` a row falls in.

    ``bounds`` (smallest, largest value) may be given when a cheaper source
    knows them; otherwise they are computed from ``df``.
    """
    lo, hi = bounds if bounds is not None else df.agg(F.min(order_col), F.max(order_col)).first()
    lo = lo or 0
    hi = hi if hi is not None else lo
    width = max(1, -(-(int(hi) - int(lo) + 1) // n_ranges))
    return df.withColumn("_rng", F.floor((F.col(order_col) - F.lit(int(lo))) / F.lit(width)).cast("int")), width


def prefix_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str = "prev_max",
    n_ranges: int = DEFAULT_RANGES,
    bounds: tuple | None = None,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows with a smaller ``order_col`` (NULL when none).

    ``order_col`` must be an integer column that is unique per row; values
    outside ``bounds``, when given, still land in the first or last range.
    """
    ranged, _ = _ranges(df, order_col, n_ranges, bounds)
    ranged = ranged.withColumn("_rng", F.least(F.greatest(F.col("_rng"), F.lit(0)), F.lit(n_ranges)))
    inside = Window.partitionBy("_rng").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local", F.max(value_col).over(inside))
    per_range = ranged.groupBy("_rng").agg(F.max(value_col).alias("_rmax"))
    carry = per_range.withColumn(
        "_carry", F.max("_rmax").over(Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_rng", "_carry")
    return (
        ranged.join(F.broadcast(carry), "_rng", "left")
        .withColumn(out_col, F.greatest("_local", "_carry"))
        .drop("_rng", "_local", "_carry")
    )


def dense_numbers(df: DataFrame, order_cols: list[str], spread_col: str, out_col: str, start: int = 1,
                  n_ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order within groups of ``spread_col`` ranges.

    Rows are spread over ``n_ranges`` groups by the integer ``spread_col``
    (a hash is a good choice); numbers are dense and unique but follow
    (group, order_cols) order rather than a global order.
    """
    ranged = df.withColumn("_rng", F.pmod(F.col(spread_col), F.lit(n_ranges)).cast("int"))
    inside = Window.partitionBy("_rng").orderBy(spread_col, *order_cols)
    ranged = ranged.withColumn("_i", F.row_number().over(inside))
    sizes = ranged.groupBy("_rng").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_rng", "_off")
    return (
        ranged.join(F.broadcast(offsets), "_rng")
        .withColumn(out_col, (F.lit(start) + F.col("_off") + F.col("_i") - 1).cast("bigint"))
        .drop("_rng", "_i", "_off")
    )
