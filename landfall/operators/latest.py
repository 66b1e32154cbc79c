"""Keep the newest row per key, and merge a keyed batch into a target.

``latest_per_key`` is a grouped ``max`` over a struct of the ordering columns
followed by the payload. Unlike a ``row_number`` window it combines partially
on the map side, so a key that holds a large share of the rows never lands
whole in one task, and the result does not depend on row order or
partitioning: ties on every ordering column resolve on the payload, and rows
equal in everything collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], payload: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (descending), then ``payload``.

    ``order`` columns compare as their natural ordering (strings by code
    point). Columns of ``df`` that are neither keys nor order columns are
    carried in ``payload`` order after the ordering columns as tie-breakers.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    rest = [c for c in payload]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)], *[F.col(c).alias(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def merge_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` (unique on ``keys``) into ``target``.

    Every target row whose key matches takes all of the batch row's values, so
    duplicate target keys become equal copies; other target rows stay as they
    are; batch keys absent from the target are added once. There is no recency
    check: the batch always wins. The batch side is small per run and is
    broadcast by AQE when it fits; otherwise both sides shuffle on the key.
    """
    cols = target.columns
    b = batch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols if c not in keys]).withColumn(
        "_matched", F.lit(True)
    )
    joined = target.join(b, list(keys), "left")
    updated = joined.select(
        *[
            F.col(c) if c in keys else F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            for c in cols
        ]
    )
    inserted = batch.join(target.select(*keys), list(keys), "left_anti").select(*cols)
    return updated.unionByName(inserted)
