"""Joins that stay spread over many tasks when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 200
"""The most frequent keys, which are split; any other key holds at most one row in ``FREQUENT``."""
SPLIT = 64
"""Parts of a frequent key."""


def join_split(rows: DataFrame, index: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner join of ``rows`` with ``index``, which has one row for each ``key`` and the number ``n`` of its rows.

    The rows of each frequent key are dealt over ``SPLIT`` parts by ``spread_by``, and its one
    index row is copied to each part. ``n`` is not in the result. ``index`` is read twice, so it
    should be a stored table. Null keys match nothing.
    """
    frequent = F.broadcast(index.orderBy(F.desc("n"), key).limit(FREQUENT).select(key, F.lit(SPLIT).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(frequent, key, "left").withColumn("part", F.pmod(F.xxhash64(spread_by), parts).cast("int")).drop("parts")
    copied = (index.drop("n").join(frequent, key, "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts"))
    return dealt.join(copied, [key, "part"]).drop("part")
