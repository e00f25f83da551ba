"""URL rules (block or allow a host with its subdomains, under a path) as a sorted range join.

A host's labels are reversed (``www.example.net`` is ``net.example.www.``), so that a
host and all its subdomains are one interval of keys. Pages and rules are cut into
the same key ranges and sorted; one sweep over a range opens a rule where its
interval begins and drops it where it ends. Intervals of hosts are nested or
disjoint, so the open rules are a stack, and only they are tried on a page.

Ranges are cut at sampled keys, and their number grows with the pages. A key with more
pages than a range should hold is a border several times over, and its pages are dealt
over all the ranges between. A rule is copied to every range that its interval touches.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES = 32
"""The least number of ranges."""
RANGE_ROWS = 1_000_000
"""Pages in a range, where there are more than fit into ``RANGES`` of this size."""
SAMPLED = 600
"""Keys sampled for each range."""


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), *_CASES), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


_CASES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_key(host: Column) -> Column:
    """The labels in reverse order, each followed by a character that sorts before all that hosts hold."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\u0001"), F.lit("\u0001"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", ranges: int = RANGES,
               range_rows: int = RANGE_ROWS) -> DataFrame:
    """Each page's ``page_id``, ``host``, ``path``, the ``rule`` that decides, and the ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and all
    subdomains, if the page's path starts with the rule's. The longest fitting rule
    (host and path together) wins, then the one with the longer host, then the
    stricter verdict. Without one, ``rule`` is null and the verdict is ``default``.
    A URL that is null or has no ``://`` has an empty host and path. Every row of
    ``pages`` gives one row, repeated ones too; other columns are ignored. Null
    hosts and paths of rules count as empty, and an empty host fits no page.
    """
    keyed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = keyed.withColumn("key", host_key(F.col("host")))
    borders = _borders(keyed, ranges, range_rows)

    @F.pandas_udf("first int, last int")
    def places(keys: pd.Series) -> pd.DataFrame:
        """The first and last range that pages with a key may lie in."""
        return pd.DataFrame({"first": [bisect_left(borders, k) for k in keys], "last": [bisect_right(borders, k) for k in keys]})

    keyed = keyed.withColumn("at", places("key"))
    spread = F.pmod(F.xxhash64("page_id", "path"), F.col("at.last") - F.col("at.first") + 1)
    pages_in = keyed.select((F.col("at.first") + spread).cast("int").alias("range"), "key", F.lit(1).alias("is_page"),
                            F.struct("page_id").alias("id"), "host", "path", F.lit(None).cast("string").alias("verdict"))
    rule_key = host_key(F.translate(F.coalesce("host", F.lit("")), *_CASES))
    interval = F.sequence(places(rule_key)["first"], places(F.concat(rule_key, F.lit("\U0010ffff")))["last"])
    rules_in = rules.where("host != ''").select(
        F.explode(interval).alias("range"), rule_key.alias("key"), F.lit(0).alias("is_page"),
        F.lit(None).cast(pages_in.schema["id"].dataType).alias("id"), F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), "verdict")
    both = (pages_in.union(rules_in).repartition(len(borders) + 1, "range")
            .sortWithinPartitions("range", "key", "is_page"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    judged = both.select("range", "key", "is_page", F.col("id.page_id").alias("page_id"), "host", "path", "verdict")
    return judged.mapInPandas(lambda parts: _sweep(parts, default),
                              f"page_id {id_type}, host string, path string, rule string, verdict string")


def _borders(keyed: DataFrame, ranges: int, range_rows: int) -> list[str]:
    """Sorted keys that cut the pages into parts of about equal size, from a sample in proportion to the number of parts."""
    n = keyed.count()
    ranges = max(ranges, math.ceil(n / range_rows))
    size = SAMPLED * ranges
    ordered = sorted(keyed.select("key").sample(min(1.0, size / max(n, 1)), seed=7).limit(2 * size).toPandas()["key"])
    return [ordered[i * len(ordered) // ranges] for i in range(1, ranges)] if ordered else [""]


def _sweep(parts: Iterator[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    """Walk one partition in key order; ``stack`` holds the rules whose intervals contain the current key."""
    stack: list[tuple[str, str, str, str]] = []
    now = None
    for part in parts:
        rule, verdict = np.full(len(part), None, object), np.full(len(part), default, object)
        columns = (part[c].to_numpy() for c in ("range", "key", "is_page", "path", "host", "verdict"))
        for i, (place, key, is_page, path, host, its_verdict) in enumerate(zip(*columns, strict=True)):
            if place != now:
                now = place
                stack.clear()
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_page:
                stack.append((key, host, path, its_verdict))
                continue
            fits = [r for r in stack if path.startswith(r[2])]
            if fits:
                _, its_host, its_path, verdict[i] = max(
                    fits, key=lambda r: (len(r[1]) + len(r[2]), len(r[1]), r[3] == "block"))
                rule[i] = its_host + its_path
        out = pd.DataFrame({"page_id": part["page_id"], "host": part["host"], "path": part["path"], "rule": rule,
                            "verdict": verdict})
        yield out[part["is_page"] == 1]
