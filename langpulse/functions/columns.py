"""Column expressions shared by the cleaning and metric steps.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_PATTERN = "<([^<>]+)>"
"""One tag of a packed tags text such as ``<c#><go>``; empty items never match."""

LOG_STAMP_PATTERN = r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) \+0000\]"
"""The bracketed request time of a web-log line, always written in UTC."""


def calendar_year(ts: str | Column) -> Column:
    """Calendar year of a zone-less timestamp, as an int."""
    return F.year(ts).cast("int")


def as_long(text: str | Column) -> Column:
    """Read a text as a 64-bit integer; null when it is not a whole number."""
    col = F.col(text) if isinstance(text, str) else text
    return col.try_cast("bigint")


def as_timestamp(text: str | Column) -> Column:
    """Read an ISO date-time text as a zone-less timestamp; null when unreadable."""
    col = F.col(text) if isinstance(text, str) else text
    return col.try_cast("timestamp_ntz")


def tag_items(tags: str | Column) -> Column:
    """Array of the tags packed in a ``<a><b>`` text, in order, repeats kept."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.regexp_extract_all(col, F.lit(TAG_PATTERN), 1)


def date_boundaries(start: str | Column, end: str | Column) -> Column:
    """Number of calendar-date boundaries from ``start`` to ``end`` (23:59 to 00:01 gives 1)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def any_null(cols: list[str]) -> Column:
    """True when any of ``cols`` is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def space_fields(line: str | Column) -> Column:
    """Split a line on single spaces, keeping empty fields."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, " ", -1)


def log_request_time(line: str | Column) -> Column:
    """Request time of a web-log line as a zone-less UTC timestamp; null when missing or unreadable."""
    return utc_wall_clock(log_request_instant(line))


def log_request_instant(line: str | Column) -> Column:
    """Request time of a web-log line as a zone-aware instant (its stamp is UTC); null when unreadable.

    Streaming watermarks need zone-aware timestamps; :func:`utc_wall_clock`
    turns an instant back into the zone-less UTC time.
    """
    col = F.col(line) if isinstance(line, str) else line
    stamp = F.regexp_extract(col, LOG_STAMP_PATTERN, 1)
    text = F.concat(F.nullif(stamp, F.lit("")), F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def utc_wall_clock(instant: str | Column) -> Column:
    """The zone-less UTC date-time of an instant, counted from the epoch, so no local clock change can shift it."""
    seconds = F.unix_micros(instant).cast("decimal(24,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    since = F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def first_csv_field(line: str | Column) -> Column:
    """Text before the first comma, untrimmed."""
    col = F.col(line) if isinstance(line, str) else line
    return F.substring_index(col, ",", 1)
