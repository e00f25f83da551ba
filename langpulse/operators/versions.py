"""Keeping a current-state table from a sequence of row versions.

:func:`latest_versions` picks, per key, the row with the greatest version
value; it is a hash aggregation with map-side combining, so a key with very
many versions is reduced on each task before anything is shuffled.

:class:`VersionedTable` stores a table as numbered, immutable snapshots under
one folder (``v=00000000000000000001`` ...). A snapshot becomes visible only
once Spark has committed it (its ``_SUCCESS`` marker exists), so a stopped
write is never read, and rewriting a snapshot number with the same input is
idempotent. Streaming sinks use the micro-batch id as the snapshot number,
which makes a replayed batch overwrite its own snapshot instead of applying
twice.

:class:`IncrementalTable` stores only the changed rows of most batches, for
tables that are much larger than what a batch touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from langpulse.sources import sinks


def latest_versions(rows: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per ``keys``: the row whose ``version`` is greatest (rows tying on it must be equal)."""
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    best = rows.groupBy(*keys).agg(F.max_by(packed, F.col(version)).alias("__row"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in others]).select(
        *rows.columns)


def merge_versions(current: DataFrame, incoming: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Insert new keys and replace older versions; merging the same input twice changes nothing."""
    return latest_versions(current.unionByName(incoming), keys, version)


class VersionedTable:
    """A Parquet table kept as committed, numbered snapshots under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, keep: int = 2):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = spark.createDataFrame([], schema).schema
        self.keep = max(2, keep)
        self._written: list[int] = []

    def _snapshot(self, version: int) -> str:
        return f"{self.path}/v={version:020d}"

    def versions(self) -> list[int]:
        fs, hpath = sinks.hadoop_path(self.spark, self.path)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def latest_version(self, before: int | None = None) -> int | None:
        candidates = [v for v in self.versions() if before is None or v < before]
        return candidates[-1] if candidates else None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed snapshot (older than ``before`` when given); empty if none."""
        version = self.latest_version(before)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.snapshot(version)

    def snapshot(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._snapshot(version))

    def write(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as snapshot ``version``, replacing a stopped or earlier write of that number.

        Snapshots this object wrote earlier in the same run are removed once
        ``keep`` newer ones exist; the newest two always stay, so a batch
        replayed after a stop still finds the snapshot before it. Snapshots
        from other runs are never removed.
        """
        sinks.write_table(df.select(*[f.name for f in self.schema.fields]), self._snapshot(version))
        if version not in self._written:
            self._written.append(version)
        self._written.sort()
        stale, self._written = self._written[:-self.keep], self._written[-self.keep:]
        for old in stale:
            fs, hpath = sinks.hadoop_path(self.spark, self._snapshot(old))
            fs.delete(hpath, True)

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1


class IncrementalTable:
    """A keyed table to which numbered batches of new and changed rows are added.

    A batch is written as it comes, so it costs its own rows and not the table's.
    Every ``merge_every``-th one is merged with all before it into a full snapshot.
    Readers take the newest snapshot and the batches after it: of rows with equal
    ``keys``, the one with the greatest ``version`` counts, or without a ``version``
    the one of the latest batch, in which no key may repeat. Writing a batch again
    replaces it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, keys: list[str], version: str | None = None,
                 merge_every: int = 16):
        self.merged = VersionedTable(spark, path, schema)
        self.changes = VersionedTable(spark, f"{path.rstrip('/')}/changes", schema, keep=2 * merge_every)
        self.keys, self.version, self.merge_every = keys, version, merge_every

    def _parts(self, before: int | None = None) -> list[DataFrame]:
        start = self.merged.latest_version(before)
        later = [v for v in self.changes.versions() if (start is None or v > start) and (before is None or v < before)]
        return [self.merged.read(before), *(self.changes.snapshot(v) for v in later)]

    def _merge(self, parts: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, [part.withColumn("__batch", F.lit(i)) for i, part in enumerate(parts)])
        return latest_versions(rows, self.keys, self.version or "__batch").drop("__batch")

    def read(self) -> DataFrame:
        parts = self._parts()
        return self._merge(parts) if len(parts) > 1 else parts[0]

    def write(self, batch: DataFrame, number: int) -> None:
        if number % self.merge_every:
            self.changes.write(batch, number)
        else:
            self.merged.write(self._merge([*self._parts(before=number), batch.select(*self.merged.schema.names)]), number)


# Equivalent SQL (DuckDB) over the raw posts table, for tests --------------------------------

UPSERT_POSTS_SQL = """
SELECT DISTINCT * FROM posts p
WHERE last_activity_date = (SELECT max(last_activity_date) FROM posts q WHERE q.id = p.id)"""

STREAM_UPSERT_POSTS_SQL = """
SELECT id, post_type_id, score, answer_count, last_activity_date, tags, body FROM (""" + UPSERT_POSTS_SQL + ")"
