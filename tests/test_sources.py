"""Readers and writers round-trip exactly. The rows here are made up for the tests."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from langpulse import jobs
from langpulse.sources.dumpcsv import read_typed_csv, write_dump_csv
from langpulse.sources.keylist import read_key_list, write_key_list
from langpulse.sources.schemas import RAW_SCHEMAS
from langpulse.sources.sinks import read_report, write_report
from langpulse.sources.xmlrows import read_post_xml
from tests.conftest import rows_of


def test_dump_csv_round_trip_keeps_nulls_blanks_markers_and_newlines(spark):
    rows = [
        (1, "u,1", 2, 'quote "q"', "line one\nline two, with comma", "\\N", datetime(2015, 1, 2, 3, 4, 5, 6),
         None, 0, None),
        (2, "", None, " ", "", "a\\Nb", datetime(2016, 1, 1), 1, 1, datetime(2017, 1, 1)),
        (3, None, 4, "back\\slash", None, "Go ", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["projects"])
    path = tempfile.mkdtemp(prefix="dump-") + "/projects"
    write_dump_csv(df, path)
    back = read_typed_csv(spark, path, RAW_SCHEMAS["projects"], multi_line=True)
    assert rows_of(back) == rows_of(df)


def test_report_round_trip_keeps_spaces(spark):
    df = spark.createDataFrame([(2015, "go ", 3), (2016, " c", None)], "year int, language string, n bigint")
    path = tempfile.mkdtemp(prefix="report-") + "/r"
    write_report(df, path, ["year"])
    assert rows_of(read_report(spark, path, df.schema)) == rows_of(df)


def test_post_xml_lines(spark):
    folder = tempfile.mkdtemp(prefix="xml-")
    lines = [
        '<?xml version="1.0" encoding="utf-8"?>',
        "<posts>",
        '  <row Id="1" PostTypeId="1" CreationDate="2015-01-01T23:59:00.123" Score="3" '
        'Tags="&lt;c#&gt;&lt;go&gt;" AnswerCount="0" Body="a &amp; b" />',
        '  <row Id="2" PostTypeId="2" CreationDate="2015-01-02T00:00:00.000" Score="-1" OwnerUserId="9" />',
        "</posts>",
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{folder}/posts")
    got = {r.id: r for r in read_post_xml(spark, f"{folder}/posts").collect()}
    assert got[1].tags == "<c#><go>" and got[1].answer_count == 0 and got[1].owner_user_id is None
    assert got[2].score == -1 and got[2].owner_user_id == 9 and got[2].tags is None


def test_post_xml_elements_anywhere(spark):
    # Made-up dump: two elements on one line, a tab after the name, one over two lines, one with an end tag.
    text = ('<?xml version="1.0"?>\n<rowset>\n<row Id="1" Score="1"/><row Id="2" Tags="a > b"/>\n<row\tId="3" />\n'
            '<row Id="4"\n  Score="x" /><row Id="5"></row></rowset>\n')
    path = tempfile.mkdtemp(prefix="xml-") + "/posts.xml"
    with open(path, "w") as file:
        file.write(text)
    assert [(r.id, r.score) for r in read_post_xml(spark, path).orderBy("id").collect()] == [
        (1, 1), (2, None), (3, None), (4, None), (5, None)]


def test_post_xml_that_cannot_be_parsed_is_an_error(spark):
    path = tempfile.mkdtemp(prefix="xml-") + "/posts.xml"
    with open(path, "w") as file:
        file.write('<posts><row Id="1"/><row Id="2 Score="3"/></posts>')
    with pytest.raises(Exception, match="unreadable element"):
        read_post_xml(spark, path).collect()


def test_key_list_keeps_spaces_and_has_no_header(spark):
    path = tempfile.mkdtemp(prefix="keys-") + "/languages"
    df = spark.createDataFrame([("go ",), ("c#",), ("tarn script",)], "language string")
    write_key_list(df, path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["c#", "go ", "tarn script"]
    assert rows_of(read_key_list(spark, path)) == rows_of(df)


def test_account_ip_lines_written(spark, sf001, out):
    per_user = {r.user_id: r.ips for r in jobs.account_ips(spark, sf001, out=out).collect()}
    lines = [r.value for r in spark.read.text(f"{out}/analysis/account_ips").collect()]
    assert len(lines) == len(per_user)
    for line in lines:
        user, ips = line[1:-2].split(",List(", 1)
        assert line.startswith("(") and line.endswith("))")
        assert ips.split(", ") == per_user[user]


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_csv_records_across_block_borders(spark, escape):
    # Made-up rows whose texts hold line breaks, quotes, commas and backslashes; blocks are far smaller than the file.
    texts = ["plain", 'a\n"b"\n\n,c\r\n', "x\n" * 400, "\\N", "", None, "end\\", '\\"\n"', "tab\t ", '"']
    rows = [(i, texts[i % 10], None if i % 3 else i * 7, datetime(2015, 1, 1 + i % 28, 3, 4, 5)) for i in range(600)]
    quoted = lambda t: "\\N" if t is None else '"' + t.replace("\\", "\\\\").replace('"', escape + '"') + '"'
    path = tempfile.mkdtemp(prefix="dump-") + "/project_languages.csv"
    with open(path, "w", newline="") as file:
        file.writelines(f"{i},{quoted(t)},{chr(92) + 'N' if n is None else n},{at}\n" for i, t, n, at in rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        back = read_typed_csv(spark, path, RAW_SCHEMAS["project_languages"], multi_line=True, escape=escape)
        assert sorted(map(tuple, back.collect())) == rows
        assert spark.read.text(path).rdd.getNumPartitions() > 20
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_unreadable_records_are_set_aside(spark, out):
    # Made-up dump with a missing field, a broken number, a broken element and a leading line break.
    root = tempfile.mkdtemp(prefix="dump-")
    with open(f"{root}/project_languages.csv", "w") as file:
        file.write('1,"go\n2",5,\\N\n2,"c"\nx3,"c",5,\\N\n4,"c",6,2015-01-02 03:04:05\n')
    with open(f"{root}/posts.xml", "w") as file:
        file.write('\n \n<posts><row Id="1" Score="2"/>\n<row Id="2" Tags="a\n<row Id="3x"/><row Id="4"/></posts>')
    counts = {(r.table_name, r.problem): r.num_records for r in jobs.salvage_dump(spark, root, out).collect()}
    assert counts == {("project_languages", "none"): 2, ("project_languages", "fields"): 1, ("project_languages", "value"): 1,
                      ("posts", "none"): 2, ("posts", "element"): 1, ("posts", "value"): 1}
    aside = {r.problem: r.record for t in ("posts", "project_languages") for r in spark.read.parquet(f"{out}/quarantine/{t}").collect()
             if r.problem != "value"}
    assert aside == {"fields": '2,"c"', "element": '<row Id="2" Tags="a'}
    assert sorted(r.language for r in spark.read.parquet(f"{out}/project_languages.parquet").collect()) == ["c", "go\n2"]
