"""Intermediate tables that survive lost executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from langpulse.sources.sinks import checkpoint_root, hadoop_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared checkpoint folder and read it back, which cuts its lineage."""
    return _write(df, f"{checkpoint_root(df.sparkSession)}/langpulse-llm/{name}-{uuid.uuid4().hex}")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like :func:`saved` whose tables are deleted when the block ends; nothing read later may need them."""
    folder = f"{checkpoint_root(spark)}/langpulse-llm/passing-{uuid.uuid4().hex}"
    try:
        yield lambda df, name: _write(df, f"{folder}/{name}-{uuid.uuid4().hex}")
    finally:
        fs, path = hadoop_path(spark, folder)
        fs.delete(path, True)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
