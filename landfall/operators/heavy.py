"""Heavy hitters: items holding at least a given share of a group's rows.

Each task folds its rows, one Arrow batch at a time, into a Misra-Gries
summary of at most ``k`` counters per group; summaries merge by adding counts
and subtracting the (k+1)-th largest, which keeps every item whose share of
the rows exceeds ``1 / (k + 1)``. The merged summaries give at most ``k``
candidates per group, a bound that does not grow with the data, so they are
broadcast to count the candidates exactly in one more pass.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _trim(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _frame(group: str, item: str, g, counts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({
        group: pd.Series([g] * len(counts), dtype=object),
        item: pd.Series(list(counts.index), dtype=object),
        "c": pd.Series([int(c) for c in counts.values], dtype="int64"),
    })


def heavy_hitters(df: DataFrame, group: str, item: str, share: float, k: int | None = None) -> DataFrame:
    """``group, item, count, total`` for items with ``count >= share * total``.

    ``count`` and ``total`` are exact; the summary only limits which items
    are counted.
    """
    k = k or int(math.ceil(2.0 / share))
    schema = f"{group} string, {item} string, c long"
    trim, frame = _trim, _frame

    def summarize(batches):
        summaries: dict = {}
        for pdf in batches:
            for g, sub in pdf.groupby(group, dropna=False, sort=False):
                vc = sub[item].value_counts(dropna=False)
                cur = summaries.get(g)
                summaries[g] = trim(vc if cur is None else cur.add(vc, fill_value=0), k)
        for g, counts in summaries.items():
            if len(counts):
                yield frame(group, item, g, counts)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = trim(pdf.groupby(item, dropna=False)["c"].sum(), k)
        return frame(group, item, pdf[group].iloc[0], counts)

    partial = df.select(group, item).mapInPandas(summarize, schema)
    candidates = partial.groupBy(group).applyInPandas(merge, schema).select(group, item)
    exact = df.join(F.broadcast(candidates), [group, item], "left_semi").groupBy(group, item).agg(
        F.count(F.lit(1)).alias("count")
    )
    totals = df.groupBy(group).agg(F.count(F.lit(1)).alias("total"))
    return exact.join(totals, group).where(F.col("count") >= F.lit(share) * F.col("total"))
