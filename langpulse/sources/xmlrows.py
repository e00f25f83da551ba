"""XML dumps of ``<row .../>`` elements, one record per element, attributes as fields.

The file is read as text that is cut before every ``<row``, and each piece is parsed
by ``from_xml``. The text source splits a large file across tasks, which the XML file
reader does not, and elements may share a line or span several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from langpulse.sources.csvrecords import parsed_once, with_problems
from langpulse.sources.schemas import POST_XML_ATTRIBUTES, RAW_SCHEMAS

_LONG_ATTRIBUTES = {"Id", "PostTypeId", "OwnerUserId", "Score", "AnswerCount"}


def post_attribute_schema() -> StructType:
    """XML attribute fields (``_Name``) of the eight post attributes cleaning uses."""
    return StructType([
        StructField(f"_{attr}", LongType() if attr in _LONG_ATTRIBUTES else StringType(), True)
        for attr, _ in POST_XML_ATTRIBUTES
    ])


def _rename_posts(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f"_{attr}").alias(name) for attr, name in POST_XML_ATTRIBUTES])


def read_xml_records(spark: SparkSession, path: str, schema: StructType, row_tag: str = "row") -> DataFrame:
    """The attributes in ``schema`` of every ``<row_tag>`` element, with ``problem`` and ``record``.

    ``problem`` is ``element`` if an element can't be parsed, and ``value`` if an attribute
    doesn't fit its type; ``record`` is then the element as it stands in its file. Both are
    null for readable elements. White space and other elements around them don't matter.
    """
    # What stands before a file's first element may begin with white space too, but then another tag follows.
    pieces = spark.read.option("lineSep", f"<{row_tag}").text(path).where(F.col("value").rlike(r"^(\s+[^\s<]|/|>)"))
    to_last_slash = F.expr("left(value, length(value) - length(substring_index(value, '/>', -1)))")
    element = F.when(F.contains("value", F.lit(f"</{row_tag}")), F.regexp_extract("value", rf"(?s)^(.*</{row_tag}\s*>|.*/>)", 1)).otherwise(to_last_slash)
    record = F.concat(F.lit(f"<{row_tag}"), F.when(element != "", element).otherwise(F.regexp_replace("value", r"\s+$", "")))
    fields = StructType([StructField(c, StringType()) for c in (*schema.names, "_unread")])
    parsed = F.from_xml("record", fields, {"rowTag": row_tag, "columnNameOfCorruptRecord": "_unread"})
    rows = pieces.select(record.alias("record")).select("record", parsed_once(parsed).alias("r"))
    given = lambda name: F.col(f"r.{name}")
    broken = F.col("r._unread").isNotNull() & F.coalesce(*(given(c) for c in schema.names)).isNull()
    return with_problems(rows, schema, given, F.when(broken, "element"))


def read_xml_rows(spark: SparkSession, path: str, schema: StructType, row_tag: str = "row") -> DataFrame:
    """The attributes of every ``<row_tag>`` element; a value of the wrong type is null.

    An element that cannot be parsed at all raises an error when it is read.
    """
    stop = F.raise_error(F.concat(F.lit("unreadable element: "), "record")).cast("boolean")
    return (read_xml_records(spark, path, schema, row_tag)
            .where(F.when(F.col("problem") == "element", stop).otherwise(True)).select(*schema.names))


def read_post_records(spark: SparkSession, path: str) -> DataFrame:
    """Every raw post column from an XML dump, whose attributes have the column names in camel case, and each record's problem."""
    columns = RAW_SCHEMAS["posts"]
    attributes = [StructField(f"_{c.name.title().replace('_', '')}", c.dataType) for c in columns]
    return read_xml_records(spark, path, StructType(attributes)).toDF(*columns.names, "problem", "record")


def read_post_xml(spark: SparkSession, path: str) -> DataFrame:
    """Post records from an XML dump: id, type, owner, score, answers, dates and tags, as raw columns."""
    return _rename_posts(read_xml_rows(spark, path, post_attribute_schema()))
