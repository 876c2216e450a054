"""Ordered scans per key that never put one key's rows into a single task.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one
task. One conversation (a test line, a bot) can hold a large share of the
whole log, so the scans here run in two levels instead:

1. rows are windowed per ``(key, slice)``, where ``slice`` is a coarse,
   order-preserving bucket of the ordering column (a time slice), so one
   task sees at most one slice of one key;
2. a per-slice summary (one row per key and slice, partially aggregated)
   is scanned per key to give each slice its carry-in;
3. the carry-in is joined back on ``(key, slice)``, a key that the windowed
   rows are already partitioned by, so only the small summary moves.

The result equals the plain window over the whole key. Keys with few rows need
no slices: their ``slice`` is NULL, and steps 2 and 3 leave them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(
    df: DataFrame,
    by: list[str],
    order: str,
    slice_col: str,
    values: dict[str, Column],
    inclusive: bool = True,
) -> DataFrame:
    """Add, per ``by`` in ``order``, the running sum of each integer expression in ``values``.

    ``inclusive`` counts the current row; otherwise only strictly earlier rows.
    ``slice_col`` must not decrease as ``order`` grows within a key.
    """
    names = list(values)
    local_w = (Window.partitionBy(*by, slice_col).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    base = df
    for name in names:
        base = base.withColumn(f"_v_{name}", values[name].cast("long"))
    # Slice totals come from the input rows (partially aggregated), not from the windowed rows,
    # so the window runs once and only the small summary is joined back.
    totals = base.where(F.col(slice_col).isNotNull()).groupBy(*by, slice_col).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    local = base.select("*", *[F.sum(f"_v_{n}").over(local_w).alias(f"_l_{n}") for n in names])
    carry_w = Window.partitionBy(*by).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, slice_col,
        *[F.sum(f"_t_{n}").over(carry_w).alias(f"_o_{n}") for n in names],
    )
    out = local.join(offsets, [*by, slice_col], "left")
    for n in names:
        total = F.coalesce(F.col(f"_o_{n}"), F.lit(0)) + F.col(f"_l_{n}")
        out = out.withColumn(n, total if inclusive else total - F.col(f"_v_{n}"))
    return out.drop(*[f"_{p}_{n}" for n in names for p in ("v", "l", "o")])


def previous_values(
    df: DataFrame,
    by: list[str],
    order: str,
    slice_col: str,
    values: dict[str, Column],
) -> DataFrame:
    """Add, per ``by`` in ``order``, the latest non-null value of each expression on an earlier row.

    Wrap a value in a struct to carry a NULL payload (a row that writes NULL
    is still a writer).
    """
    names = list(values)
    local_w = (Window.partitionBy(*by, slice_col).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, -1))
    base = df
    for name in names:
        base = base.withColumn(f"_v_{name}", values[name])
    totals = base.where(F.col(slice_col).isNotNull()).groupBy(*by, slice_col).agg(
        *[F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col(order))).alias(f"_t_{n}")
          for n in names])
    local = base.select(
        "*", *[F.last(f"_v_{n}", ignorenulls=True).over(local_w).alias(f"_l_{n}") for n in names])
    carry_w = Window.partitionBy(*by).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, slice_col,
        *[F.last(f"_t_{n}", ignorenulls=True).over(carry_w).alias(f"_o_{n}") for n in names],
    )
    out = local.join(offsets, [*by, slice_col], "left")
    for n in names:
        out = out.withColumn(n, F.coalesce(F.col(f"_l_{n}"), F.col(f"_o_{n}")))
    return out.drop(*[f"_{p}_{n}" for n in names for p in ("v", "l", "o")])


def time_slice(df: DataFrame, ts: str, seconds: int) -> DataFrame:
    """Add ``slice``, the number of the ``seconds``-wide time slot that ``ts`` falls in."""
    return df.withColumn("slice", F.call_function("div", F.unix_seconds(F.col(ts)), F.lit(seconds)).cast("long"))
