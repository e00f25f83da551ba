"""Queries over a folder of tables, one for each operation on documents, pages and conversations.

Each takes the session and the folder that holds ``documents.parquet`` and the
other tables, runs an operation over the whole table, and returns one row for
each document, page or conversation. Long results, such as texts and token ids,
are returned as SHA-256 digests, which makes results easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.llm.chat_format import conversation_digests
from langpulse.llm.decontamination import find_leaks
from langpulse.llm.importance_sampling import resample
from langpulse.llm.language_id import identify_languages, letter_pieces, train_language_model
from langpulse.llm.near_duplicates import near_duplicates
from langpulse.llm.nearest_neighbours import nearest_neighbours
from langpulse.llm.piece_tokenizer import PieceModel, load_model, token_digests
from langpulse.llm.quality_rules import MEASURES, ablations, passes, rule_ledger
from langpulse.llm.ranked_search import search
from langpulse.llm.repeated_passages import cut_repeated_passages
from langpulse.llm.toxicity import fit_toxicity, score_toxicity
from langpulse.llm.url_rules import judge_urls

WHITE_SPACE = r"[\x20\x09-\x0D]+"
TOXIC = 0.3
"""The score from which a document counts as toxic."""
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
"""Verdict, host and path of the rules that :func:`url_verdicts` applies."""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def piece_model(folder: str | None = None) -> PieceModel:
    """The 32,000-piece BPE model, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    return load_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by their id: nothing is learned from them."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many lie in passages that occur earlier, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "))
    return cut_repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                              F.sha2(kept, 256).alias("kept_sha256"), "factors")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document under links of 85% common three-word shingles, and the one that stays."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=85)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides each page's URL, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digests of every conversation as it reads back from its training text."""
    return conversation_digests(_table(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of each document, whether it fails the base rules, and whether the full policy keeps it."""
    ledger = rule_ledger(_table(spark, folder, "documents"))
    return ledger.select("doc_id", *MEASURES, (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed")


def rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """For each quality rule, the documents that fail it and those that only it removes."""
    return ablations(rule_ledger(_table(spark, folder, "documents")), "v1")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from labelled documents outside the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from documents outside the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out()), letter_pieces(piece_model()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text they decode to."""
    return token_digests(_table(spark, folder, "documents"), piece_model())


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The test items, with their last sentence as the answer and what comes before it as the question."""
    text, last = F.coalesce("text", F.lit("")), r"(?s)^(.*[.?!])(\s+\S.*)$"
    answer = F.regexp_extract(text, last, 2)
    return _table(spark, folder, "benchmark").select(
        "item_id", F.when(answer != "", F.regexp_extract(text, last, 1)).otherwise(text).alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item, with the item and how much of its question and answer they hold."""
    return find_leaks(_table(spark, folder, "documents"), benchmark_items(spark, folder))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of each document by its likeness to the benchmark's texts, and the rank of those drawn."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
