"""A dump of CSV, XML and text files gives the same raw tables and reports as the Parquet tables it came from."""

from __future__ import annotations

import os
import tempfile
from xml.sax.saxutils import quoteattr

import pytest

from langpulse import jobs
from langpulse.sources.dump import dump_path, read_dump_records
from langpulse.sources.dumpcsv import write_dump_csv
from langpulse.sources.raw import read_raw
from langpulse.sources.schemas import ALL_RAW_TABLES, REPOSITORY_TABLES
from tests.conftest import rows_of


def write_dump(spark, raw: str) -> str:
    """Write the raw tables as a dump folder."""
    root = tempfile.mkdtemp(prefix="dump-")
    for table in REPOSITORY_TABLES:
        write_dump_csv(read_raw(spark, raw, table), dump_path(root, table))
    for table in ("weblog", "accounts"):
        read_raw(spark, raw, table).write.text(dump_path(root, table))
    with open(dump_path(root, "posts"), "w", encoding="utf-8") as file:
        file.write('<?xml version="1.0" encoding="utf-8"?>\n<posts>\n')
        for row in read_raw(spark, raw, "posts").toLocalIterator():
            fields = [f"{name.title().replace('_', '')}={quoteattr(str(value))}"
                      for name, value in row.asDict().items() if value is not None]
            file.write(f"  <row {' '.join(fields)} />\n")
        file.write("</posts>\n")
    return root


def test_reports_from_a_dump_equal_those_from_parquet(spark, sf001, out):
    counts = {r.table_name: r.num_rows for r in jobs.import_dump(spark, write_dump(spark, sf001), out=f"{out}/raw").collect()}
    assert counts == {t: read_raw(spark, sf001, t).count() for t in ALL_RAW_TABLES}
    for table in ALL_RAW_TABLES:
        assert rows_of(read_raw(spark, f"{out}/raw", table)) == rows_of(read_raw(spark, sf001, table)), table
    want = jobs.refresh_all_reports(spark, sf001, out=f"{out}/a")
    got = jobs.refresh_all_reports(spark, f"{out}/raw", out=f"{out}/b")
    assert rows_of(got) == rows_of(want)
    for report in ("repository_metrics", "qa_metrics"):
        a, b = (rows_of(spark.read.text(f"{out}/{zone}/analysis/{report}")) for zone in "ab")
        assert a == b


def test_quotes_escaped_by_a_backslash(spark):
    # Made-up rows in the style of a MySQL export.
    root = tempfile.mkdtemp(prefix="dump-")
    with open(os.path.join(root, "project_languages.csv"), "w") as file:
        file.write('1,"say \\"c\\", twice",5,"2015-01-02 03:04:05"\n2,"a\\\\b",\\N,\\N\n3,"end\\\\",7,\\N\n')
    rows = read_dump_records(spark, root, "project_languages", escape="\\").orderBy("project_id").collect()
    assert [(r.language, r.bytes) for r in rows] == [('say "c", twice', 5), ("a\\b", None), ("end\\", 7)]
    assert rows[0].created_at.year == 2015


def test_a_folder_without_any_table_is_an_error(spark, out):
    with pytest.raises(ValueError, match="no table"):
        jobs.import_dump(spark, tempfile.mkdtemp(prefix="dump-"), out=out)


def test_a_filter_on_parsed_records_parses_each_only_once(spark):
    # Made-up records; the last of each kind can't be read.
    root = tempfile.mkdtemp(prefix="dump-")
    with open(os.path.join(root, "project_languages.csv"), "w") as file:
        file.write('1,"c",5,\\N\n2,"d",x,\\N\n')
    with open(os.path.join(root, "posts.xml"), "w") as file:
        file.write('<posts>\n<row Id="1" Score="2" />\n<row Id="2" Score="x" />\n</posts>\n')
    for table, parser in (("project_languages", "from_csv("), ("posts", "from_xml(")):
        rows = read_dump_records(spark, root, table)
        for test, records in (("problem is null", 1), ("problem = 'value'", 1)):
            chosen = rows.where(test)
            assert chosen.count() == records
            assert chosen._jdf.queryExecution().optimizedPlan().toString().count(parser) == 1


def test_values_that_do_not_fit_are_found_in_compiled_code(spark):
    # Made-up records: a wrong number, a wrong date, both, and none.
    root = tempfile.mkdtemp(prefix="dump-")
    with open(os.path.join(root, "project_languages.csv"), "w") as file:
        file.write('1,"c",x,\\N\n2,"c",5,never\n3,"c",x,never\n4,"c",5,2015-01-02 03:04:05\n')
    rows = read_dump_records(spark, root, "project_languages").orderBy("project_id")
    assert [r.problem for r in rows.collect()] == ["value", "value", "value", None]
    # Spark compiles no expression that holds a lambda function.
    assert "lambdafunction" not in rows._jdf.queryExecution().optimizedPlan().toString()
