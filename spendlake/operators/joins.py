"""Join helpers that keep big inputs from being shuffled or skewed needlessly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_membership(
    df: DataFrame,
    keys: DataFrame,
    on: list[str],
    flag: str,
    salt_cols: list[str] | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Add boolean ``flag``: whether the row's ``on`` values occur in ``keys``.

    ``keys`` is de-duplicated with map-side combining, so only distinct keys
    travel. The join strategy is left to Spark's adaptive execution, which
    measures the materialised key set: a small one is broadcast (the big
    side is then not shuffled at all); a large one is joined by sort-merge,
    and a partition holding a hot key on the big side is split across tasks.
    Its size is measured rather than estimated, and no extra pass over the
    input is spent counting it.

    Where adaptive execution is off, ``salt_buckets`` spreads every key over
    that many tasks: the big side is salted by a hash of ``salt_cols`` and
    each key is replicated once per salt value.
    """
    marked = keys.select(*on).distinct().withColumn(flag, F.lit(True))
    if salt_buckets:
        salt_cols = salt_cols or df.columns
        big = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
        small = marked.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        out = big.join(small, on + ["_salt"], "left").drop("_salt")
    else:
        out = df.join(marked, on, "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
