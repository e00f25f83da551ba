"""Writing tables and reports, and locating the output zone.

Every sink overwrites its target in one Spark write, so a rerun after a stop
replaces whatever a stopped run left. Spark's commit protocol writes
``_SUCCESS`` only after all tasks commit; :func:`is_complete` uses that marker
to tell a finished output from an unfinished one.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from langpulse import OUTPUT_LAYOUT

CSV_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}
"""CSV options that keep leading and trailing spaces and empty strings as written."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    A cluster must name one (``spark.checkpoint.dir``); only a session with a
    ``local`` master and no folder set gets a fresh temporary one, since there
    the driver's disk is the executors' disk.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="langpulse-checkpoints-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a shared folder, or pass an output root")


def default_output_root(spark: SparkSession, raw_root: str) -> str:
    """An output zone under the session's shared checkpoint folder, one per raw root and output layout."""
    digest = hashlib.sha1(raw_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/langpulse/layout-{OUTPUT_LAYOUT}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the session's shared folder if it has none yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = checkpoint_root(spark)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``, for listing and existence checks."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def fingerprint(spark: SparkSession, inputs: list[str], *parameters: object) -> str:
    """A digest of parameters and of the path, size and time of every input file."""
    seen = [repr(parameters)]
    for path in inputs:
        fs, hpath = hadoop_path(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()


def _commit_time(spark: SparkSession, path: str) -> int:
    fs, hpath = hadoop_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return fs.getFileStatus(hpath).getModificationTime()


def _marker(path: str, made_from: str, time: int) -> str:
    """The marker's name says what made the output and when; a later write to the output outdates it."""
    return f"{path.rstrip('/')}/_made_from-{made_from}-{time}"


def is_current(spark: SparkSession, path: str, made_from: str) -> bool:
    """Whether the last committed write to ``path`` was marked as made from this fingerprint."""
    return is_complete(spark, path) and path_exists(spark, _marker(path, made_from, _commit_time(spark, path)))


def mark_current(spark: SparkSession, path: str, made_from: str) -> None:
    fs, hpath = hadoop_path(spark, _marker(path, made_from, _commit_time(spark, path)))
    fs.create(hpath, True).close()


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Overwrite a multi-part table."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_TEXT_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_report(df: DataFrame, path: str, order_by: list[str | Column] | None = None, header: bool = True) -> None:
    """Overwrite a single-file CSV report, sorted within its one part.

    Reports are small aggregates, so gathering them into one task is bounded by
    the number of result groups, not by the input.
    """
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    (one.write.mode("overwrite").options(**CSV_TEXT_OPTIONS)
     .option("header", "true" if header else "false").csv(path))


def read_report(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """Read a CSV report back by position with declared types."""
    return (spark.read.schema(schema).options(**CSV_TEXT_OPTIONS)
            .option("header", "true" if header else "false")
            .option("enforceSchema", "true").csv(path))


def write_lines(df: DataFrame, path: str) -> None:
    """Overwrite a text output of one line per row of a single string column."""
    df.write.mode("overwrite").text(path)


def run_concurrently(actions: list[Callable[[], object]], max_parallel: int = 8) -> list[object]:
    """Submit independent Spark jobs (usually writes) from several driver threads at once.

    Each job is still distributed by Spark; running them side by side keeps the
    cluster busy when single jobs are small (one-file tables, per-table
    profiles) instead of leaving executors idle between them. The first error
    is raised after all submitted jobs finish.
    """
    if len(actions) <= 1 or max_parallel <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
