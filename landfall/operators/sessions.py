"""Activity sessions without putting a whole user in one task.

A session is a run of a user's events in which each event comes at most
``gap`` after the previous one. A plain window over ``user_id`` would sort
every event of a user in one task, which fails for an account that sends a
large share of all traffic. Instead time is cut into chunks as long as the
gap. A user's events in one chunk always belong to one session, so a grouped
aggregate, which combines map-side, turns them into one row. Only these rows,
whose number per user is bounded by the time span divided by the gap, are
stitched across chunk borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sessionize(events: DataFrame, user: str, ts: str, weight: str | None = None, gap_us: int = 30 * 60 * 1_000_000) -> DataFrame:
    """``user, session_start, session_end, events`` for each session.

    ``events`` holds one row per event; ``weight`` (default 1) is added up as
    the session's size. A gap of exactly ``gap_us`` stays in the same session.
    """
    w_col = F.col(weight) if weight else F.lit(1).cast("long")
    e = events.select(F.col(user).alias("_u"), F.col(ts).alias("_t"), w_col.alias("_w"))
    chunk = F.floor(F.unix_micros("_t") / F.lit(max(gap_us, 1)))
    parts = e.groupBy("_u", chunk.alias("_chunk")).agg(F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.sum("_w").alias("_n"))

    # Stitch the per-chunk sessions of each user.
    wu = Window.partitionBy("_u").orderBy("_s")
    prev_end = F.lag("_e").over(wu)
    joins = F.when(prev_end.isNull() | ((F.unix_micros("_s") - F.unix_micros(prev_end)) > gap_us), 1).otherwise(0)
    glob = parts.withColumn("_new", joins).withColumn("_gid", F.sum("_new").over(wu))
    return glob.groupBy("_u", "_gid").agg(
        F.min("_s").alias("session_start"), F.max("_e").alias("session_end"), F.sum("_n").alias("events")
    ).select(F.col("_u").alias(user), "session_start", "session_end", "events")
