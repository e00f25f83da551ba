"""Operators on small made-up tables, and approximate results within their stated bounds."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from langpulse import jobs
from langpulse.operators.forks import fork_roots
from langpulse.operators.profiling import profile_columns
from langpulse.operators.trend import linear_trend
from langpulse.operators.versions import VersionedTable, merge_versions
from langpulse.plans.questions import response_days
from langpulse.sources.raw import read_raw
from tests.conftest import rows_of


def test_merge_versions_is_idempotent(spark):
    current = spark.createDataFrame([(1, "2020-01-01", "a"), (2, "2020-01-01", "b")], "id long, v string, x string")
    incoming = spark.createDataFrame([(1, "2021-01-01", "a2"), (1, "2019-01-01", "old"), (3, "2020-01-01", "c")],
                                     "id long, v string, x string")
    once = merge_versions(current, incoming, ["id"], "v")
    twice = merge_versions(once, incoming, ["id"], "v")
    assert rows_of(once) == rows_of(twice) == [(1, "2021-01-01", "a2"), (2, "2020-01-01", "b"), (3, "2020-01-01", "c")]


def test_versioned_table_removes_only_its_own_older_snapshots(spark):
    path = tempfile.mkdtemp(prefix="vt-keep-") + "/t"
    earlier = VersionedTable(spark, path, "id long")
    earlier.write(spark.createDataFrame([(0,)], "id long"), 0)
    table = VersionedTable(spark, path, "id long")
    for v in range(1, 5):
        table.write(spark.createDataFrame([(v,)], "id long"), v)
    assert table.versions() == [0, 3, 4] and table.read().collect()[0].id == 4


def test_versioned_table_reads_latest_committed_snapshot(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-") + "/t", "id long")
    assert table.read().count() == 0
    table.write(spark.createDataFrame([(1,)], "id long"), 0)
    table.write(spark.createDataFrame([(1,), (2,)], "id long"), 1)
    assert table.versions() == [0, 1] and table.read().count() == 2 and table.read(before=1).count() == 1


def test_fork_roots_chains(spark):
    # Made-up chain 1 <- 2 <- 3 <- 4, a fork 5 of a missing project 99, and a second child 6 of 1.
    projects = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 1), (7, None)], "id long, forked_from long")
    assert rows_of(fork_roots(projects)) == [(1, 4, 3)]


def test_fork_roots_long_chain(spark):
    n = 300
    projects = spark.createDataFrame([(i, i - 1 if i > 0 else None) for i in range(n)], "id long, forked_from long")
    assert rows_of(fork_roots(projects)) == [(0, n - 1, n - 1)]


def test_linear_trend(spark):
    df = spark.createDataFrame([("a", 2012, 1), ("a", 2013, 3), ("a", 2014, 5), ("b", 2013, 2), ("c", 2012, 4),
                                ("c", 2014, 4)], "g string, year int, y long")
    got = {r.g: r for r in linear_trend(df, "g", "year", "y", x_origin=2013).collect()}
    assert set(got) == {"a", "c"}
    assert got["a"].slope == pytest.approx(2.0) and got["a"].intercept == pytest.approx(3.0)
    assert got["a"].r2 == pytest.approx(1.0) and got["c"].r2 is None and got["c"].num_points == 2


def test_approximate_profile_within_bounds(spark, sf001):
    approx = {r.col_name: r for r in jobs.approx_profile(spark, sf001).collect()}
    exact = {r.col_name: r for r in profile_columns(read_raw(spark, sf001, "commits")).collect()}
    assert set(approx) == set(exact)
    for name, e in exact.items():
        a = approx[name]
        assert (a.num_rows, a.num_nulls, a["min"], a["max"]) == (e.num_rows, e.num_nulls, e["min"], e["max"])
        tolerance = 1 if e.num_distinct <= 100 else 0.08 * e.num_distinct
        assert abs(a.num_distinct - e.num_distinct) <= tolerance, name


def test_approximate_user_counts_within_bounds(spark, sf001):
    approx = {(r.year, r.language): r.num_users_est for r in jobs.approx_num_users(spark, sf001).collect()}
    exact = {(r.year, r.language): r.num_users for r in jobs.num_users(spark, sf001, out=None).collect()}
    assert set(approx) == set(exact)
    for key, e in exact.items():
        assert abs(approx[key] - e) <= (1 if e <= 100 else 0.08 * e), key
    so_approx = {(r.year, r.language): r.so_num_users_est for r in jobs.approx_so_num_users(spark, sf001).collect()}
    so_exact = {(r.year, r.language): r.so_num_users for r in jobs.so_num_users(spark, sf001).collect()}
    assert set(so_approx) == set(so_exact)
    for key, e in so_exact.items():
        assert abs(so_approx[key] - e) <= (1 if e <= 100 else 0.08 * e), key


def test_response_time_quantiles_rank_bounds(spark, sf001):

    got = {r.language: r for r in jobs.response_time_quantiles(spark, sf001).collect()}
    posts = jobs.cleaned_posts(spark, sf001).where(F.col("created_at").isNotNull() & F.col("closed_at").isNotNull())
    values = {}
    for r in posts.select("language", response_days().alias("d")).collect():
        values.setdefault(r.language, []).append(r.d)
    assert set(got) == set(values)
    for lang, ds in values.items():
        ds.sort()
        n = len(ds)
        assert got[lang].num_closed == n
        for q, v in ((0.5, got[lang].p50_days), (0.9, got[lang].p90_days)):
            ranks = [i for i, d in enumerate(ds) if d == v]
            assert ranks and min(abs(i - q * n) for i in ranks + [ranks[-1] + 1]) <= max(1, 0.01 * n), lang


def fork_table(spark, pairs):
    return spark.createDataFrame(pairs, "id long, forked_from long")


def test_fork_roots_of_a_long_chain_and_a_wide_tree(spark):
    chain = [(1, None)] + [(i, i - 1) for i in range(2, 151)]
    wide = [(1000, None)] + [(i, 1000) for i in range(1001, 1400)]
    orphans = [(5000, 9999), (None, 1), (5001, None)]
    got = {r.root_id: (r.num_forks, r.max_depth) for r in fork_roots(fork_table(spark, chain + wide + orphans)).collect()}
    assert got == {1: (149, 149), 1000: (399, 1)}


@pytest.mark.parametrize("length", [1, 2, 3])
def test_fork_circle_is_an_error(spark, length):
    circle = [(i, (i + 1) % length) for i in range(length)]
    with pytest.raises(ValueError, match="circle"):
        fork_roots(fork_table(spark, [(10, 0), *circle]))


def test_upsert_job_twice_changes_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="upsert-twice-")
    first = rows_of(jobs.upsert_posts(spark, sf001, out=out))
    second = rows_of(jobs.upsert_posts(spark, sf001, out=out))
    assert first == second
    assert len(first) == read_raw(spark, sf001, "posts").select("id").distinct().count()
