"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, as a
table that the next one reads. ``sf_dir`` is the folder that holds the documents and
the tables that stages learn from or compare with.

Documents may have further columns of any name. Null and empty texts are clean and stay,
as do rows without an id; repeated rows are treated alike, so all of them stay or go.

Run it with ``run(spark, folder)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.llm.decontamination import without_leaks
from langpulse.llm.near_duplicates import near_duplicates
from langpulse.llm.piece_tokenizer import encode_documents
from langpulse.llm.queries import TOXIC, benchmark_items, piece_model
from langpulse.llm.repeated_passages import cut_repeated_passages
from langpulse.llm.toxicity import fit_toxicity, score_toxicity
from langpulse.sources.sinks import checkpoint_root


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and the whole row beside them, so that no name of its columns can clash with an added one."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier, learned from the folder's ``labels``, scores as clean, and those without text."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    is_clean = (F.col("score") < TOXIC) | ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return score_toxicity(_packed(docs), model).where(is_clean).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates; rows that share an id stay or go together."""
    copies = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies.hint("merge"), F.col("doc_id") == F.col("copy_id"), "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    left = cut_repeated_passages(_packed(docs)).where("n_removed = 0 or n_removed < n_words")
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return left.select(*(new.get(f.name, F.col("row").getField(f.name)).cast(f.dataType).alias(f.name) for f in docs.schema))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no item of the folder's ``benchmark``."""
    return without_leaks(docs, benchmark_items(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with begin and end marks."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/langpulse-llm/pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
