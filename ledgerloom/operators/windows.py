"""Skew-tolerant ordered running sums.

A plain running sum `sum(v).over(partitionBy(account).orderBy(t))` puts every
row of an account into one task; one hot account (a house player can hold a
large share of all rows) then becomes a straggler.  Here the order is cut
into coarse buckets that are monotone in it (a day, an id range):

1. bucket totals per (account, bucket) - a partially aggregated group-by;
2. a running sum over the small bucket table gives each bucket's offset;
3. each offset goes ahead of its bucket's rows as a row of its own, and a
   running sum inside the bucket, partitioned by (account, bucket), starts
   from it.

Step 3 spreads a hot account over as many tasks as it has buckets, and
shuffles the rows once: a join would shuffle them another time, as its
NULL-safe keys (a NULL app id is its own account) are not the window's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on `keys` treating NULL = NULL as a match; the result keeps the left key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in keys])
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in keys])


def running_sum(df: DataFrame, partition: list[str], order: list[str], value: Column | str,
                out: str, bucket: Column) -> DataFrame:
    """Add `out` = running sum of `value` per `partition` in `order`, current row included.

    `bucket` must be non-decreasing along `order` within a partition, and
    `value` must be NULL where its columns are.
    """
    v = F.col(value) if isinstance(value, str) else value
    base = df.withColumn("_rs_b", bucket)
    totals = base.groupBy(*partition, "_rs_b").agg(F.sum(v).alias("_rs_t"))
    before = (Window.partitionBy(*partition).orderBy("_rs_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*partition, "_rs_b",
                            F.coalesce(F.sum("_rs_t").over(before), F.lit(0.0)).alias("_rs_off"))
    within = (Window.partitionBy(*partition, "_rs_b").orderBy(F.col("_rs_off").isNull(), *order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (base.unionByName(offsets, allowMissingColumns=True)
            .withColumn(out, F.first("_rs_off").over(within) + F.sum(v).over(within))
            .filter(F.col("_rs_off").isNull()).drop("_rs_b", "_rs_off"))
