"""Exact nearest-rank percentiles per group, without one task per group.

The nearest-rank p-th percentile of n values is the k-th smallest with
k = ceil(p * n). Sorting each group in one task would not survive a group
holding a third of all rows, and an in-memory frequency map grows with the
number of distinct values. Here a first pass counts values per coarse bucket
(a grouped aggregate that combines map-side), cumulative bucket counts locate
the bucket holding rank k, and only in those few buckets are the distinct
values counted and their counts added up in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_percentiles(df: DataFrame, group: str, value: str, quantiles: Sequence[float], names: Sequence[str],
                      bucket_width: float = 1.0) -> DataFrame:
    """``group, rows, <names...>``: nearest-rank percentiles of ``value`` per group."""
    v = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    v = v.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    hist = v.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c"))
    wcum = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(wcum)).withColumn("_n", F.sum("_c").over(Window.partitionBy("_g")))
    qs = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(quantiles)])
    targets = (
        hist.select("_g", "_n").distinct()
        .select("_g", "_n", F.explode(qs).alias("_q"))
        .select("_g", "_n", F.col("_q.qi").alias("_qi"),
                F.greatest(F.lit(1), F.ceil(F.col("_q.q") * F.col("_n"))).cast("long").alias("_k"))
    )
    # The bucket holding rank k: the first whose cumulative count reaches k.
    located = targets.join(hist.select("_g", "_b", "_c", "_cum"), "_g").where(
        (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))
    ).select("_g", "_n", "_qi", "_b", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r"))
    picked_buckets = located.select("_g", "_b").distinct()
    values = v.join(picked_buckets, ["_g", "_b"]).groupBy("_g", "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy("_g", "_b").orderBy("_v"))
    values = values.withColumn("_cum", upto)
    answers = located.join(values, ["_g", "_b"]).where("_r <= _cum AND _r > _cum - _c").select("_g", "_n", "_qi", "_v")
    out = answers.groupBy("_g", "_n").pivot("_qi", list(range(len(quantiles)))).agg(F.first("_v"))
    return out.select(
        F.col("_g").alias(group), F.col("_n").alias("rows"),
        *[F.col(str(i)).alias(n) for i, n in enumerate(names)],
    )
