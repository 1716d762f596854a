"""The salted membership join flags exactly what the plain join flags, hot keys included."""

from __future__ import annotations

from spendlake.operators.joins import flag_membership


def test_salted_join_equals_plain_join(spark):
    # One key holds most rows; keys may repeat in the key set.
    rows = [(i, "hot" if i % 4 else f"k{i % 7}") for i in range(2000)] + [(5000, None)]
    df = spark.createDataFrame(rows, "id long, k string")
    keys = spark.createDataFrame([("hot",), ("hot",), ("k1",), ("k3",), (None,)], "k string")
    plain = {(r["id"], r["f"]) for r in flag_membership(df, keys, ["k"], "f").collect()}
    salted = {(r["id"], r["f"]) for r in flag_membership(df, keys, ["k"], "f", salt_cols=["id"], salt_buckets=4).collect()}
    assert plain == salted
    assert len(plain) == len(rows)
    assert dict(plain)[1] is True and dict(plain)[5000] is False and dict(plain)[0] is False
