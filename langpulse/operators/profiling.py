"""Column profiles: nulls, spaces, blanks, value range and distinct count per column.

All statistics of all profiled columns come from one aggregation, so a table
is scanned once however many columns it has; the one-row result is reshaped
into one row per column with ``inline``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from langpulse.operators.cleaning import with_cleaned_sql

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FLOATING = (FloatType, DoubleType)


def _sketch_input(c: Column, dtype: DataType) -> Column:
    """A value the HLL sketch accepts (integers and strings as they are, other types as text)."""
    if isinstance(dtype, (StringType, IntegerType, LongType)):
        return c
    if isinstance(dtype, (ByteType, ShortType)):
        return c.cast("bigint")
    if isinstance(dtype, _FLOATING):
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    return c.cast("string")


def _column_stats(name: str, dtype: DataType, approx_lg_k: int | None) -> list[Column]:
    """Aggregate expressions for one column: nulls, spaces, blanks, min, max, distinct."""
    c = F.col(name)
    missing = c.isNull() | F.isnan(c) if isinstance(dtype, _FLOATING) else c.isNull()
    if isinstance(dtype, StringType):
        spaces, blanks = F.count_if(c == " "), F.count_if(c == "")
        lo, hi = F.min(F.length(c)).cast("bigint"), F.max(F.length(c)).cast("bigint")
    else:
        spaces = blanks = F.lit(0).cast("bigint")
        if isinstance(dtype, _INTEGRAL):
            lo, hi = F.min(c).cast("bigint"), F.max(c).cast("bigint")
        else:
            lo = hi = F.lit(None).cast("bigint")
    if approx_lg_k is None:
        distinct = F.count_distinct(c)
    else:
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(c, dtype), approx_lg_k))
    return [F.count_if(missing), spaces, blanks, lo, hi, distinct]


def profile_columns(df: DataFrame, cols: list[str] | None = None,
                    approx_lg_k: int | None = None, columns_per_pass: int = 16) -> DataFrame:
    """Profile ``cols`` of ``df`` (all columns by default), one output row per column, in order.

    ``num_nulls`` counts nulls and, for floating columns, NaN; ``num_spaces`` and
    ``num_blanks`` count strings equal to one space and to the empty string;
    ``min``/``max`` are lengths for strings, values for integers and null for
    other types; ``num_distinct`` counts distinct non-null values, exactly, or,
    when ``approx_lg_k`` is given, estimated by a mergeable HLL sketch of
    ``2**approx_lg_k`` buckets (relative standard error about ``1.04/sqrt(2**k)``),
    whose size does not grow with the data.

    Exact distinct counts expand every row once per column before the
    shuffle, so columns are profiled ``columns_per_pass`` at a time: a narrow
    table is scanned once, a very wide one a few times instead of being
    multiplied by its width.
    """
    cols = list(cols or df.columns)
    passes = [cols[i:i + columns_per_pass] for i in range(0, len(cols), columns_per_pass)] or [[]]
    return reduce(DataFrame.unionByName, [_profile_pass(df, chunk, approx_lg_k) for chunk in passes])


def _profile_pass(df: DataFrame, cols: list[str], approx_lg_k: int | None) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, name in enumerate(cols):
        for j, expr in enumerate(_column_stats(name, types[name], approx_lg_k)):
            aggs.append(expr.alias(f"__{i}_{j}"))
    one_row = df.select(*cols).agg(*aggs)
    structs = []
    for i, name in enumerate(cols):
        nulls, spaces, blanks, lo, hi, distinct = [F.col(f"__{i}_{j}").cast("bigint") for j in range(6)]
        rows = F.col("__rows")
        structs.append(F.struct(
            F.lit(name).alias("col_name"),
            F.lit(type(types[name]).__name__).alias("data_type"),
            rows.alias("num_rows"),
            nulls.alias("num_nulls"),
            spaces.alias("num_spaces"),
            blanks.alias("num_blanks"),
            (rows - nulls - spaces - blanks).alias("count"),
            lo.alias("min"),
            hi.alias("max"),
            distinct.alias("num_distinct"),
        ))
    return one_row.select(F.inline(F.array(*structs)))


POSTS_PROFILED = ("answer_count", "post_id", "owner_id", "post_type", "score", "language", "year")
"""Cleaned post columns that are profiled; the two timestamps are not."""


# Equivalent SQL (DuckDB), for tests ----------------------------------------------------------

def profile_sql(source: str, columns: list[tuple[str, str]]) -> str:
    """SQL profiling ``columns`` (name, Spark type class name) of the relation ``source``."""
    parts = []
    for name, dtype in columns:
        c = f'"{name}"'
        nulls = f"{c} IS NULL OR isnan({c})" if dtype in ("DoubleType", "FloatType") else f"{c} IS NULL"
        if dtype == "StringType":
            spaces, blanks = f"count(*) FILTER (WHERE {c} = ' ')", f"count(*) FILTER (WHERE {c} = '')"
            lo, hi = f"min(length({c}))", f"max(length({c}))"
        else:
            spaces = blanks = "0"
            integral = dtype in ("ByteType", "ShortType", "IntegerType", "LongType")
            lo, hi = (f"min({c})", f"max({c})") if integral else ("NULL", "NULL")
        parts.append(
            f"SELECT '{name}' AS col_name, '{dtype}' AS data_type, count(*) AS num_rows, "
            f"count(*) FILTER (WHERE {nulls}) AS num_nulls, CAST({spaces} AS BIGINT) AS num_spaces, "
            f"CAST({blanks} AS BIGINT) AS num_blanks, "
            f"count(*) - count(*) FILTER (WHERE {nulls}) - {spaces} - {blanks} AS count, "
            f"CAST({lo} AS BIGINT) AS min, CAST({hi} AS BIGINT) AS max, "
            f"count(DISTINCT {c}) AS num_distinct FROM {source}")
    return "\nUNION ALL\n".join(parts)


RAW_USERS_PROFILE_SQL = profile_sql("users", [
    ("id", "LongType"), ("login", "StringType"), ("name", "StringType"), ("created_at", "TimestampNTZType"),
    ("type", "StringType"), ("fake", "ShortType"), ("deleted", "ShortType"), ("long", "DoubleType"),
    ("lat", "DoubleType"), ("country_code", "StringType"), ("company", "StringType"), ("state", "StringType"),
    ("city", "StringType"),
])

CLEANED_PROFILE_COLUMNS = {
    "users": [("user_id", "LongType"), ("year", "IntegerType")],
    "projects": [("project_id", "LongType"), ("owner_id", "LongType"), ("language", "StringType"),
                 ("year", "IntegerType")],
    "project_languages": [("project_id", "LongType"), ("language", "StringType"), ("year", "IntegerType")],
    "commits": [("commit_id", "LongType"), ("author_id", "LongType"), ("committer_id", "LongType"),
                ("project_id", "LongType"), ("year", "IntegerType")],
    "pull_requests": [("pr_id", "LongType"), ("head_project_id", "LongType"), ("project_id", "LongType"),
                      ("head_commit_id", "LongType"), ("base_commit_id", "LongType"), ("pr_number", "LongType")],
    "pull_request_history": [("event_id", "LongType"), ("pr_id", "LongType"), ("action", "StringType"),
                             ("actor_id", "LongType"), ("year", "IntegerType")],
    "issues": [("issue_id", "LongType"), ("project_id", "LongType"), ("issue_number", "LongType"),
               ("year", "IntegerType")],
    "issue_events": [("event_id", "LongType"), ("issue_id", "LongType"), ("action", "StringType"),
                     ("year", "IntegerType")],
}

PROFILE_REPOSITORY_TABLES_SQL = with_cleaned_sql("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, * FROM ({profile_sql(f'cl_{t}', cols)})"
    for t, cols in CLEANED_PROFILE_COLUMNS.items()))

PROFILE_POSTS_SQL = with_cleaned_sql(profile_sql("cl_posts", [
    ("answer_count", "LongType"), ("post_id", "LongType"), ("owner_id", "LongType"), ("post_type", "LongType"),
    ("score", "LongType"), ("language", "StringType"), ("year", "IntegerType"),
]))
