"""Web-log field splitting agrees with a plain-Python reading for generated lines, including doubled spaces,
empty lines and lines with fewer than three fields. All lines are generated."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from langpulse.plans import weblog

fields = st.sampled_from(["", "-", "7", "10.0.0.1", "[01/May/2019:01:00:00", "+0000]", "GET", "x y"])
lines = st.lists(fields, min_size=0, max_size=6).map(" ".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=0, max_size=25))
def test_requests_per_user_matches_python_split(spark, generated):
    df = spark.createDataFrame([(line,) for line in generated], "line string")
    got = {r.user_id: r.num_requests for r in weblog.requests_per_user(df).collect()}
    parts = [line.split(" ") for line in generated]
    want = Counter(p[2] for p in parts if len(p) >= 3)
    assert got == dict(want)
