"""Records of CSV files whose quoted fields may hold line breaks, read by many tasks per file.

Spark splits a text file into blocks of whole lines. Whether a line break ends a record
depends on the number of quotes before it in the file. A first pass counts the quotes of
each block, so every task knows whether its block begins inside a quoted field. Tasks then
join the lines of a record. Only records that cross a block's border are put together
afterwards, from their parts. Where every line has an even number of quotes, lines are
records, and there is nothing to join.

A record that can't be read is kept as it stands, with its ``problem``, instead of being
turned into nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

READ_OPTIONS = {
    "nullValue": "\\N", "quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "columnNameOfCorruptRecord": "_unread",
}
TAIL, MIDDLE, HEAD, WHOLE = range(4)
"""Parts of a record that crosses a block's border, in the order they have within a block."""


def read_records(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """Every record under ``path`` as it stands in its file, as ``record``; empty lines between records are left out."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"))
    unescaped = _where_held("value", '\\"', lambda x: F.regexp_replace(x, r"\\.", "")) if escape == "\\" else F.col("value")
    quotes = F.length(unescaped) - F.length(F.replace(unescaped, F.lit('"'), F.lit("")))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    # One entry for each block with a break inside a field: no more than the file blocks that the driver lists anyway.
    broken = (lines.select("file", "block", quotes.alias("quotes")).groupBy("file", "block")
              .agg(F.sum("quotes").alias("quotes"), F.max(F.col("quotes") % 2).alias("odd"))
              .withColumn("before", before).where("before % 2 = 1 or odd = 1").select("file", "block", "before").collect())
    if not broken:
        return _records(lines.select(F.col("value").alias("record")))
    inside = {(r.file, r.block) for r in broken if (r.before or 0) % 2}
    parts = lines.mapInArrow(lambda batches: _join_lines(batches, escape, inside), "file string, block long, part int, record string")
    whole = parts.where(F.col("part") == WHOLE).select("record")
    if inside:
        place = Window.partitionBy("file").orderBy("block", "part")
        cut = parts.where(F.col("part") != WHOLE).withColumn("number", F.sum((F.col("part") == HEAD).cast("int")).over(place))
        pieces = F.sort_array(F.collect_list(F.struct("block", "record")))
        whole = whole.union(cut.groupBy("file", "number").agg(F.array_join(F.transform(pieces, lambda x: x["record"]), "\n")).drop("file", "number"))
    return _records(whole)


def _records(lines: DataFrame) -> DataFrame:
    """Records without the carriage return of their last line; empty ones are left out."""
    return lines.select(_where_held("record", "\r", lambda x: F.regexp_replace(x, r"\r$", "")).alias("record")).where("record != ''")


def _where_held(name: str, part: str, change: Callable[[Column], Column]) -> Column:
    """The changed text where it holds ``part``; the search for it costs much less than a regular expression."""
    return F.when(F.contains(F.col(name), F.lit(part)), change(F.col(name))).otherwise(F.col(name))


def parsed_once(value: Column) -> Column:
    """``value``, worked out once for each row.

    Spark moves a filter on fields of a parsed record below the step that parses it, and then parses
    the record anew for every field that the filter names. It moves none below ``explode``.
    """
    return F.explode(F.array(value))


def parse_records(records: DataFrame, schema: StructType, escape: str = '"') -> DataFrame:
    """The columns of ``schema``, by position, with ``problem`` and ``record``, which are null for readable records.

    ``problem`` is ``fields`` if a record has too few or too many of them, and ``value`` if
    one doesn't fit its column's type.
    """
    text = F.col("record")
    if escape == "\\":
        text = _where_held("record", '\\"', lambda x: F.regexp_replace(x, r'(?<!\\)((?:\\\\)*)\\"', '$1""'))
    fields = StructType([StructField(name, StringType()) for name in (*schema.names, "_unread")])
    parsed = F.from_csv(text, fields.simpleString()[len("struct<"):-1].replace(":", " "), READ_OPTIONS)
    rows = records.select("record", parsed_once(parsed).alias("r"))
    given = lambda name: F.replace(F.col(f"r.{name}"), F.lit("\\\\"), F.lit("\\"))
    return with_problems(rows, schema, given, F.when(F.col("r._unread").isNotNull(), "fields"))


def with_problems(rows: DataFrame, schema: StructType, given, problem: Column) -> DataFrame:
    """Cast each field's text, ``given(name)``, to its type; a text that doesn't fit is a problem of the record."""
    typed = rows.select("record", problem.alias("problem"), *(given(f.name).alias(f"{f.name}_text") for f in schema)).select(
        "record", "problem", *(F.col(f"{f.name}_text").try_cast(f.dataType).alias(f.name) for f in schema),
        reduce(or_, (F.col(f"{f.name}_text").isNotNull() & F.col(f"{f.name}_text").try_cast(f.dataType).isNull() for f in schema)).alias("unfit"))
    problem = F.coalesce("problem", F.when(F.col("unfit"), "value"))
    return typed.select(*schema.names, problem.alias("problem"), F.when(problem.isNotNull(), F.col("record")).alias("record"))


def readable(rows: DataFrame) -> DataFrame:
    """The columns of parsed records; a record with a problem is an error."""
    stop = F.raise_error(F.concat(F.lit("unreadable record ("), "problem", F.lit("): "), "record")).cast("boolean")
    return rows.where(F.when(F.col("problem").isNotNull(), stop).otherwise(True)).drop("problem", "record")


def _join_lines(batches: Iterator[pa.RecordBatch], escape: str, inside: set[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Join the lines of records; ``inside`` names the blocks that begin within a record."""
    key, held, part = None, [], WHOLE

    def rows(records: pa.Array, part: int) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays([pa.array([key[0]] * n, pa.string()), pa.array([key[1]] * n, pa.int64()),
                                           pa.array([part] * n, pa.int32()), records], ["file", "block", "part", "record"])

    def left_over() -> Iterator[pa.RecordBatch]:
        if held:
            yield rows(pa.array(["\n".join(held)], pa.string()), MIDDLE if part == TAIL else HEAD)

    for batch in batches:
        blocks, values = batch.column("block").to_numpy(), batch.column("value")
        files = pc.dictionary_encode(batch.column("file"))
        file = files.indices.to_numpy()
        bare = pc.replace_substring_regex(values, r"\\.", "") if escape == "\\" else values
        quotes = pc.count_substring(bare, '"').to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(blocks, prepend=-1) != 0) | (np.diff(file, prepend=-1) != 0))
        for begin, end in zip(edges, [*edges[1:], len(blocks)]):
            own = (files.dictionary[int(file[begin])].as_py(), int(blocks[begin]))
            if own != key:
                yield from left_over()
                key, held, part = own, [], TAIL if own in inside else WHOLE
            is_open = bool(held) or part == TAIL
            ends = np.flatnonzero((is_open + np.cumsum(quotes[begin:end])) % 2 == 0) + begin
            starts = np.concatenate([[begin], ends + 1])
            alone = starts[:-1] == ends
            if is_open and len(ends):
                alone[0] = False
            if alone.any():
                yield rows(values.take(pa.array(ends[alone])), WHOLE)
            for a, b in zip(starts[:-1][~alone], ends[~alone]):
                yield rows(pa.array(["\n".join([*held, *values.slice(a, b - a + 1).to_pylist()])], pa.string()), part)
                held, part = [], WHOLE
            held += values.slice(starts[-1], end - starts[-1]).to_pylist()
    yield from left_over()
