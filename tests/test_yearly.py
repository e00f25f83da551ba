"""Replacing one year of a stored table."""

from __future__ import annotations

import os

import pytest

from langpulse.operators.yearly import YearlyTable


def _table(spark, out):
    rows = spark.createDataFrame([(1, 2014), (2, 2015), (3, 2015), (4, 2016)], "id long, year int")
    table = YearlyTable(spark, f"{out}/t", rows.schema)
    assert table.read().count() == 0
    table.write(rows)
    return table


def _ids(table, year=None):
    rows = table.read()
    return sorted(r.id for r in (rows if year is None else rows.where(f"year = {year}")).collect())


def _files(folder):
    return {(f, os.stat(os.path.join(d, f)).st_mtime_ns) for d, _, names in os.walk(folder) for f in names}


def test_only_the_given_year_is_replaced(spark, out):
    table = _table(spark, out)
    before = table.year_folders()
    files = _files(before["year=2014"]) | _files(before["year=2016"])
    delivery = spark.createDataFrame([(7, 2015), (7, 2015), (8, 2014)], "id long, year int")
    for _ in range(2):
        table.replace_year(delivery, 2015)
        assert _ids(table) == [1, 4, 7, 7]
    after = table.year_folders()
    assert {y for y in after if after[y] != before[y]} == {"year=2015"}
    assert files == _files(after["year=2014"]) | _files(after["year=2016"])


def test_a_year_can_become_empty_or_new(spark, out):
    table = _table(spark, out)
    table.replace_year(table.read().where("false"), 2015)
    assert _ids(table) == [1, 4] and _ids(table, 2015) == []
    table.replace_year(spark.createDataFrame([(9, 2017)], "id long, year int"), 2017)
    assert _ids(table) == [1, 4, 9]


def test_a_year_can_be_replaced_by_what_it_holds(spark, out):
    table = _table(spark, out)
    table.replace_year(table.read().union(table.read()), 2015)
    assert _ids(table) == [1, 2, 2, 3, 3, 4]


def test_a_stopped_replacement_changes_nothing(spark, out):
    table = _table(spark, out)
    broken = spark.range(100).selectExpr("if(id = 99, cast(raise_error('stopped') as long), id) as id", "2015 as year")
    with pytest.raises(Exception, match="stopped"):
        table.replace_year(broken, 2015)
    with pytest.raises(Exception, match="stopped"):
        table.write(broken)
    assert _ids(table) == [1, 2, 3, 4]
    table.replace_year(spark.createDataFrame([(5, 2015)], "id long, year int"), 2015)
    assert _ids(table) == [1, 4, 5]


def test_one_year_is_read_from_its_own_folder(spark, out):
    plan = _table(spark, out).read().where("year = 2015")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
