"""Key lists: one value per line of text, read and written untrimmed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.sources.sinks import write_lines


def read_key_list(spark: SparkSession, path: str, column: str = "language") -> DataFrame:
    """One row per line of the text file or folder at ``path``, as a single ``column``; spaces are kept."""
    return spark.read.text(path).select(F.col("value").alias(column))


def write_key_list(df: DataFrame, path: str, column: str = "language") -> None:
    """Overwrite ``path`` with one line per row of ``column``, no header."""
    write_lines(df.select(F.col(column).alias("value")), path)
