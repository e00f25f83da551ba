"""Downloaded dumps: headerless CSV tables, posts as XML, and logs as plain lines.

A dump folder holds ``<table>.csv`` for the code-hosting tables, ``posts.xml``, and
``weblog.txt`` and ``accounts.txt``; each may be a file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.sources.csvrecords import parse_records, read_records
from langpulse.sources.schemas import ALL_RAW_TABLES, RAW_SCHEMAS
from langpulse.sources.sinks import path_exists
from langpulse.sources.xmlrows import read_post_records

SUFFIXES = {"posts": "xml", "weblog": "txt", "accounts": "txt"}
"""File endings of the tables that are not CSV."""

def dump_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.{SUFFIXES.get(table, 'csv')}"


def tables_in_dump(spark: SparkSession, root: str) -> list[str]:
    """The raw tables that a dump folder holds."""
    return [t for t in ALL_RAW_TABLES if path_exists(spark, dump_path(root, t))]


def read_dump_records(spark: SparkSession, root: str, table: str, escape: str = '"') -> DataFrame:
    """One table of a dump with its declared columns, and ``problem`` and ``record`` for records that can't be read.

    ``escape`` is the CSV files' quote escape. Log lines have no problem.
    """
    path = dump_path(root, table)
    if table == "posts":
        return read_post_records(spark, path)
    if table in SUFFIXES:
        return spark.read.text(path).select(F.col("value").alias("line"), F.lit(None).cast("string").alias("problem"),
                                            F.lit(None).cast("string").alias("record"))
    return parse_records(read_records(spark, path, escape), RAW_SCHEMAS[table], escape)
