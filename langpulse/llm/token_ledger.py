"""Token totals by source, language and tokenizer version, kept up to date by changes.

A ledger is a folder of batches. A batch sums its changes per group (documents and
tokens gained or lost) and is written in one Spark commit to a folder named by its
id. Totals are the sums over all batches, so an inserted, deleted or recounted
document costs one small row, never a new count of the corpus. A batch that is in the
ledger is never written again, and one whose write stopped midway doesn't count until it
is committed: a job that was stopped or ran twice changes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from langpulse.llm.piece_tokenizer import Encoder, PieceModel
from langpulse.llm.words import chunks
from langpulse.sources.sinks import hadoop_path, is_complete

GROUP = ("source", "lang", "tokenizer")
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def commit_batch(ledger: str, batch_id: str, changes: DataFrame) -> None:
    """Write one batch of changes to the ledger folder, unless it holds a batch of this id.

    ``changes`` has ``source``, ``lang``, ``tokenizer``, ``change`` and the token counts
    ``old_tokens`` and ``new_tokens``. An ``insert`` adds a document with its new count, a
    ``delete`` takes one away with its old count, and a ``revise`` replaces the old count
    by the new one. Null groups are groups of their own; a null count is 0. Any other
    ``change``, null included, is an error.
    """
    if not re.fullmatch(r"[A-Za-z0-9-]+", batch_id):
        raise ValueError("a batch id consists of letters, digits and hyphens")
    path = f"{ledger.rstrip('/')}/batch={batch_id}"
    if is_complete(changes.sparkSession, path):
        return
    kind = F.col("change")
    sign = (F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0)
            .otherwise(F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null"))))))
    gained = F.when(kind != "delete", F.coalesce("new_tokens", F.lit(0))).otherwise(0)
    lost = F.when(kind != "insert", F.coalesce("old_tokens", F.lit(0))).otherwise(0)
    (changes.groupBy(*GROUP).agg(F.sum(sign).cast("long").alias("documents"), F.sum(gained - lost).cast("long").alias("tokens"))
     .write.mode("overwrite").parquet(path))


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens of every group that still has any, over all committed batches; none without a batch."""
    fs, done = hadoop_path(spark, f"{ledger.rstrip('/')}/batch=*/_SUCCESS")
    committed = [str(file.getPath().getParent()) for file in fs.globStatus(done) or []]
    batches = spark.read.schema(SCHEMA).parquet(*committed) if committed else spark.createDataFrame([], SCHEMA)
    return (batches.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of pieces in ``text`` (null: 0); a column of that name is replaced."""
    others = [c for c in docs.columns if c != "n_tokens"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            sizes = [np.diff(encoder.encode(chunk)[1]) for chunk in chunks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))],
                                             ["row", "n_tokens"])

    schema = StructType(rows.schema.fields[:1] + StructType.fromDDL("n_tokens long").fields)
    return rows.mapInArrow(count, schema).select(*(F.col("row").getField(c).alias(c) for c in others), "n_tokens")
