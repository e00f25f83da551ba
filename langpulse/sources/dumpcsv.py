"""Headerless CSV dumps read by position with declared types.

Dumps follow the MySQL export convention: ``\\N`` is a missing value and a
literal backslash is written doubled, so a text that really is ``\\N`` comes
back as text. Fields are quoted RFC-4180 style (a quote inside is doubled),
which lets descriptors hold commas, quotes and newlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from langpulse.sources.csvrecords import parse_records, read_records, readable
from langpulse.sources.schemas import metric_schema
from langpulse.sources.sinks import read_report

DUMP_CSV_OPTIONS = {
    "header": "false",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "mode": "PERMISSIVE",
}


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False,
                   escape: str = '"') -> DataFrame:
    """Read a headerless dump CSV (file, folder or glob) by column position with ``schema``.

    ``multi_line`` must be on when quoted fields may hold newlines. Large files are
    still read by many tasks, at the cost of a first pass that counts quotes, and a
    record that can't be read stops the job. ``escape`` is what stands before a quote
    inside a field: another quote, or a backslash in exports that write ``\\"``.
    """
    if multi_line:
        return readable(parse_records(read_records(spark, path, escape), schema, escape))
    df = spark.read.schema(schema).options(**DUMP_CSV_OPTIONS).option("escape", escape).csv(path)
    return df.select(*[
        F.replace(F.col(f.name), F.lit("\\\\"), F.lit("\\")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def dump_text(df: DataFrame) -> DataFrame:
    """Double every backslash in text columns, as the dump convention requires before writing."""
    return df.select(*[
        F.replace(F.col(f.name), F.lit("\\"), F.lit("\\\\")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_dump_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headerless dump CSV: ``\\N`` for nulls, doubled backslashes, quoted fields where needed."""
    (dump_text(df).write.mode("overwrite").options(**DUMP_CSV_OPTIONS)
     .option("emptyValue", '""').csv(path))


def read_metric_csv(spark: SparkSession, path: str, measure: str) -> DataFrame:
    """Read a headed ``(year, language, measure)`` report by position, dropping rows with a null field."""
    return read_report(spark, path, metric_schema(measure)).dropna()
