"""Streaming jobs give the batch result whatever the batching, and resume after a stop without doubling."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from langpulse.operators import cleaning
from langpulse.operators.versions import latest_versions
from langpulse.plans import questions, repositories, weblog
from langpulse.plans.languages import top_languages
from langpulse.sources.raw import read_raw
from langpulse.streaming import jobs as streams
from tests.conftest import rows_of


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files under ``folder``, rows spread by a hash of all columns."""
    spread = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        spread.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part={i}")
    return [f"{folder}/part={i}" for i in range(parts)]


def test_clean_commits_stream_in_batches_with_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-commits-")
    raw = read_raw(spark, sf001, "commits")
    parts = split_into_files(spark, raw, f"{scratch}/all", 4)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, part in enumerate(parts[:2]):
        os.rename(part, f"{landing}/batch={i}")
    first = streams.stream_clean_commits(spark, landing, f"{scratch}/out", max_files_per_trigger=1)
    assert first.count() < raw.count()
    for i, part in enumerate(parts[2:], start=2):
        os.rename(part, f"{landing}/batch={i}")
    result = streams.stream_clean_commits(spark, landing, f"{scratch}/out", max_files_per_trigger=1)
    assert rows_of(result) == rows_of(cleaning.clean_table(raw, "commits"))
    again = streams.stream_clean_commits(spark, landing, f"{scratch}/out", max_files_per_trigger=1)
    assert again.count() == result.count()


def test_num_commits_stream_matches_batch_after_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-num-commits-")
    raw = read_raw(spark, sf001, "commits")
    projects = read_raw(spark, sf001, "projects")
    parts = split_into_files(spark, raw, f"{scratch}/all", 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    os.rename(parts[0], f"{landing}/batch=0")
    streams.stream_num_commits(spark, landing, projects, f"{scratch}/out", max_files_per_trigger=1)
    for i, part in enumerate(parts[1:], start=1):
        os.rename(part, f"{landing}/batch={i}")
    result = streams.stream_num_commits(spark, landing, projects, f"{scratch}/out", max_files_per_trigger=1)
    clean_p = cleaning.clean_table(projects, "projects")
    expected = repositories.num_commits(cleaning.clean_table(raw, "commits"), clean_p, top_languages(clean_p))
    assert rows_of(result) == rows_of(expected)


def test_qa_stream_matches_batch(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-qa-")
    posts = read_raw(spark, sf001, "posts")
    projects = read_raw(spark, sf001, "projects")
    split_into_files(spark, posts, f"{scratch}/landing", 3)
    result = streams.stream_qa_metrics(spark, f"{scratch}/landing", projects, f"{scratch}/out",
                                       max_files_per_trigger=1)
    langs = top_languages(cleaning.clean_table(projects, "projects"))
    expected = questions.qa_panel(cleaning.clean_posts(posts, langs))
    assert rows_of(result) == rows_of(expected.select(*result.columns))


def test_requests_per_hour_stream_counts_late_lines(spark):
    scratch = tempfile.mkdtemp(prefix="stream-hours-")
    # Made-up log lines: the second file holds a line two hours late.
    first = [(f"1.1.1.1 - 7 [01/May/2019:0{h}:10:00 +0000] \"GET / HTTP/1.1\" 200 1",) for h in range(1, 6)]
    late = [("1.1.1.1 - 7 [01/May/2019:03:50:00 +0000] \"GET / HTTP/1.1\" 200 1",),
            ("1.1.1.1 - 8 [01/May/2019:09:00:00 +0000] \"GET / HTTP/1.1\" 200 1",)]
    spark.createDataFrame(first, "line string").coalesce(1).write.parquet(f"{scratch}/landing/batch=0")
    spark.createDataFrame(late, "line string").coalesce(1).write.parquet(f"{scratch}/landing/batch=1")
    result = streams.stream_requests_per_hour(spark, f"{scratch}/landing", f"{scratch}/out", max_files_per_trigger=1)
    expected = weblog.requests_per_hour(spark.read.parquet(f"{scratch}/landing").select("line"))
    assert rows_of(result) == rows_of(expected)
    got = {(r.hour_start.hour, r.user_id): r.num_requests for r in result.collect()}
    assert got[(3, "7")] == 2


def test_upsert_stream_matches_batch(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-upsert-")
    posts = read_raw(spark, sf001, "posts")
    split_into_files(spark, posts, f"{scratch}/landing", 4)
    result = streams.stream_upsert_posts(spark, f"{scratch}/landing", f"{scratch}/out", max_files_per_trigger=1)
    expected = latest_versions(posts, ["id"], "last_activity_date").select(*result.columns)
    assert rows_of(result) == rows_of(expected)


def test_requests_per_hour_restart_without_new_input_is_stable(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-hours-restart-")
    source = streams.raw_stream_path(sf001, "weblog")
    first = rows_of(streams.stream_requests_per_hour(spark, source, f"{scratch}/out"))
    again = rows_of(streams.stream_requests_per_hour(spark, source, f"{scratch}/out"))
    assert first == again == rows_of(weblog.requests_per_hour(read_raw(spark, sf001, "weblog")))


def test_writer_runs_as_a_continuous_stream(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-continuous-")
    source = streams.raw_stream_path(sf001, "weblog")
    query = streams.requests_per_user_writer(spark, source, f"{scratch}/out").trigger(
        processingTime="1 second").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    result = streams.requests_table(spark, f"{scratch}/out").read()
    assert rows_of(result) == rows_of(weblog.requests_per_user(read_raw(spark, sf001, "weblog")))
