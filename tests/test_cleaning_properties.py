"""Cleaning rules hold for generated rows: the Spark cleaner keeps exactly the rows a plain-Python reading
of the rules keeps, and gives each removed row the first rule it breaks. All rows are generated."""

from __future__ import annotations

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from langpulse.operators import cleaning
from langpulse.sources.schemas import RAW_SCHEMAS

YEARS = (2007, 2019)
ids = st.one_of(st.none(), st.integers(min_value=0, max_value=3_000_000_000))
times = st.one_of(st.none(), st.datetimes(min_value=datetime(1970, 1, 1), max_value=datetime(2038, 1, 1)))
languages = st.one_of(st.none(), st.sampled_from(["Go", "go ", "", "\\N", "a\\Nb", "C#", "VELO", "tarn script"]))


def python_reason(row: dict) -> str | None:
    if any(row[c] is None for c in ("id", "owner_id", "language", "created_at")) or row["language"] == "":
        return "null"
    if "\\N" in row["language"]:
        return "marker"
    return None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ids, ids, languages, times), min_size=0, max_size=30))
def test_project_cleaning_matches_rules(spark, rows):
    raw_rows = [(i, "u", o, "n", None, lang, t, None, 0, None) for i, o, lang, t in rows]
    raw = spark.createDataFrame(raw_rows, RAW_SCHEMAS["projects"])
    cleaned = cleaning.clean_table(raw, "projects").collect()
    kept = sorted((r.project_id, r.owner_id, r.language, r.year) for r in cleaned)
    dicts = [dict(id=i, owner_id=o, language=lang, created_at=t) for i, o, lang, t in rows]
    want = sorted((d["id"], d["owner_id"], d["language"].lower(), d["created_at"].year)
                  for d in dicts if python_reason(d) is None)
    assert kept == want
    reasons = sorted(r.reason for r in cleaning.rejected_rows(raw, "projects").collect())
    assert reasons == sorted(python_reason(d) for d in dicts if python_reason(d) is not None)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ids, ids, ids, ids, times), min_size=0, max_size=30))
def test_commit_cleaning_matches_rules(spark, rows):
    raw = spark.createDataFrame([(i, "sha", a, c, p, t) for i, a, c, p, t in rows], RAW_SCHEMAS["commits"])
    kept = sorted(tuple(r) for r in cleaning.clean_table(raw, "commits", YEARS).collect())
    want = sorted((i, a, c, p, t.year) for i, a, c, p, t in rows
                  if None not in (i, a, c, p, t) and YEARS[0] <= t.year <= YEARS[1])
    assert kept == want
    reasons = sorted(r.reason for r in cleaning.rejected_rows(raw, "commits", YEARS).collect())
    expected = sorted("null" if None in (i, a, c, p, t) else "year" for i, a, c, p, t in rows
                      if None in (i, a, c, p, t) or not YEARS[0] <= t.year <= YEARS[1])
    assert reasons == expected
