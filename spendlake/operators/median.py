"""Exact medians and quartiles per group without buffering every row of a group.

Rows are first reduced to (group, value, count) with map-side combining, so a
hot group contributes one row per distinct amount rather than one per
transaction. A running count over each group's distinct values, ordered by
value, then locates the ranks in question. The window sorts (and spills if
needed) instead of holding a group's values in an aggregation buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranked(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Distinct values with ``_n``, the group's number of values, and ``_cum``, how many are no larger."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_cols)
    return counts.select(
        *group_cols,
        value_col,
        F.sum("_c").over(ordered).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
        "_c",
    )


def _at_rank(value_col: str, k: Column) -> Column:
    """Aggregate: the group's k-th smallest value, counted from 1."""
    return F.max(F.when((F.col("_cum") - F.col("_c") < k) & (F.col("_cum") >= k), F.col(value_col)))


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """One row per group: the middle value, or the mean of the two middle values, as DOUBLE."""
    first_k = ((F.col("_n") + 1) / 2).cast("long")  # floor((n+1)/2)
    second_k = (F.col("_n") / 2).cast("long") + 1  # floor(n/2)+1
    picked = _ranked(df, group_cols, value_col).groupBy(*group_cols).agg(
        _at_rank(value_col, first_k).alias("_lo"), _at_rank(value_col, second_k).alias("_hi")
    )
    return picked.select(
        *group_cols, ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias(out_col)
    )


def quartiles(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """One row per group: q1 and q3 as DECIMAL(25,4), interpolated between the neighbouring values of a DECIMAL(15,2) column.

    Of n ordered values they lie a quarter and three quarters of the way from the first to the last. In quarters of a
    step these places are whole numbers, so no digit is lost.
    """
    picks = []
    for name, quarters in (("q1", 1), ("q3", 3)):
        steps = quarters * (F.col("_n") - 1)
        below = F.floor(steps / 4)
        picks += [
            _at_rank(value_col, below + 1).alias(f"{name}_low"),
            _at_rank(value_col, F.least(below + 2, F.col("_n"))).alias(f"{name}_high"),
            F.max(steps % 4).cast("decimal(2,0)").alias(f"{name}_part"),
        ]
    picked = _ranked(df, group_cols, value_col).groupBy(*group_cols).agg(*picks)

    def between(name: str) -> Column:
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        return (low + (high - low) * F.col(f"{name}_part") / 4).cast("decimal(25,4)").alias(name)

    return picked.select(*group_cols, between("q1"), between("q3"))
