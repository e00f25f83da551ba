"""Reading the raw zone: one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from langpulse.sources.schemas import RAW_SCHEMAS


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a raw table with its declared column types.

    The declared schema is applied on read, so the Parquet scan prunes to the
    columns a plan uses and pushes its filters down.
    """
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(root, table))

