"""Exact sets of numeric ids that can be stored and merged, for distinct counts over any union of groups.

Distinct counts can't be added up, but sets can: ids are cut into buckets of 32,768, and a
bucket's members are the bits of one 4 KB value, which compresses well where few are set.
Merging works bit by bit, so no id is shuffled again once its group is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_sets(rows: DataFrame, keys: list[str], id_column: str) -> DataFrame:
    """The distinct ids of each group: ``keys``, ``bucket`` and ``members``. Null ids are left out."""
    bits = rows.where(F.col(id_column).isNotNull()).select(
        *keys, F.bitmap_bucket_number(id_column).alias("bucket"), F.bitmap_bit_position(id_column).alias("bit"))
    return bits.groupBy(*keys, "bucket").agg(F.bitmap_construct_agg("bit").alias("members"))


def merged_sets(sets: DataFrame, keys: list[str]) -> DataFrame:
    """The union of the sets that agree in ``keys``."""
    return sets.groupBy(*keys, "bucket").agg(F.bitmap_or_agg("members").alias("members"))


def num_members(members: str = "members") -> Column:
    """Aggregate: the ids in all buckets of a set."""
    return F.sum(F.bitmap_count(members))
