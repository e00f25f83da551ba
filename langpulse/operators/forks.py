"""Resolving fork chains to their original project by pointer jumping.

Each fork points at the project it was forked from, when that project is in the
table. Every round joins the forks that are not yet resolved with all pointers, so
that each jumps to its pointer's pointer and doubles the distance it covers: a
chain of length ``d`` takes about ``log2(d)`` rounds. A fork whose pointer is an
original project is resolved and leaves the join, so the root of a large tree is a
join key in one round only. Each round's result is checkpointed to the session's
shared checkpoint folder, which cuts the growing lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.sources.sinks import ensure_checkpoint_dir


def fork_pointers(projects: DataFrame) -> DataFrame:
    """``(id, anc, depth)`` of every fork whose parent is in the table: the parent, at depth 1."""
    forks = projects.where("id is not null and forked_from is not null").select("id", F.col("forked_from").alias("anc"))
    present = projects.where("id is not null").select(F.col("id").alias("anc")).distinct()
    return forks.join(present, "anc", "left_semi").select("id", "anc", F.lit(1).cast("long").alias("depth"))


def resolve_roots(projects: DataFrame) -> DataFrame:
    """``(id, root_id, depth)`` of every fork: its chain's original project and its distance to it.

    Raises ``ValueError`` if forks point at each other in a circle.
    """
    ensure_checkpoint_dir(projects.sparkSession)
    active = fork_pointers(projects).checkpoint()
    resolved = active.where("false")
    longest = active.count()
    while not active.isEmpty():
        if active.agg(F.max("depth")).first()[0] > longest:
            raise ValueError("some projects are forks of each other in a circle")
        pointers = resolved.union(active).select(
            F.col("id").alias("anc"), F.col("anc").alias("next"), F.col("depth").alias("further"))
        step = active.join(pointers, "anc", "left").select(
            "id", F.coalesce("next", "anc").alias("anc"), (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
            F.col("next").isNull().alias("done")).checkpoint()
        resolved = resolved.union(step.where("done").drop("done"))
        active = step.where("not done").drop("done")
    return resolved.withColumnRenamed("anc", "root_id")


def fork_roots(projects: DataFrame) -> DataFrame:
    """Per root with at least one fork: forks that resolve to it and the deepest chain below it."""
    return resolve_roots(projects).groupBy("root_id").agg(
        F.count(F.lit(1)).alias("num_forks"), F.max("depth").cast("int").alias("max_depth"))


# Equivalent SQL (DuckDB) over the raw projects table, for tests -----------------------------

FORK_ROOTS_SQL = """
WITH RECURSIVE
nodes AS (
  SELECT p.id, q.id AS parent FROM projects p LEFT JOIN projects q ON p.forked_from = q.id
  WHERE p.id IS NOT NULL),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM nodes
  UNION ALL
  SELECT w.id, n.parent, w.depth + 1 FROM walk w JOIN nodes n ON n.id = w.cur WHERE n.parent IS NOT NULL),
ends AS (SELECT id, arg_max(cur, depth) AS root_id, max(depth) AS depth FROM walk GROUP BY id)
SELECT root_id, count(*) AS num_forks, CAST(max(depth) AS INT) AS max_depth
FROM ends WHERE id <> root_id GROUP BY root_id"""
