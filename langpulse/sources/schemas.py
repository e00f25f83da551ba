"""Declared schemas of the raw dump tables and of the cleaned zone.

Raw schemas are declared once and applied on read, so a file whose writer chose
narrower or different physical types still yields the same logical table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, S, T, SH, D, I = LongType(), StringType(), TimestampNTZType(), ShortType(), DoubleType(), IntegerType()

RAW_SCHEMAS: dict[str, StructType] = {
    "users": _struct(
        ("id", L), ("login", S), ("name", S), ("created_at", T), ("type", S), ("fake", SH),
        ("deleted", SH), ("long", D), ("lat", D), ("country_code", S), ("company", S),
        ("state", S), ("city", S),
    ),
    "projects": _struct(
        ("id", L), ("url", S), ("owner_id", L), ("name", S), ("descriptor", S), ("language", S),
        ("created_at", T), ("forked_from", L), ("deleted", SH), ("updated_at", T),
    ),
    "project_languages": _struct(("project_id", L), ("language", S), ("bytes", L), ("created_at", T)),
    "commits": _struct(
        ("id", L), ("sha", S), ("author_id", L), ("committer_id", L), ("project_id", L), ("created_at", T),
    ),
    "pull_requests": _struct(
        ("id", L), ("head_repo_id", L), ("base_repo_id", L), ("head_commit_id", L),
        ("base_commit_id", L), ("pull_request_id", L), ("intra_branch", SH),
    ),
    "pull_request_history": _struct(
        ("id", L), ("pull_request_id", L), ("created_at", T), ("action", S), ("actor_id", L),
    ),
    "issues": _struct(
        ("id", L), ("repo_id", L), ("reporter_id", L), ("assignee_id", L), ("pull_request", SH),
        ("pull_request_id", L), ("created_at", T), ("issue_id", S),
    ),
    "issue_events": _struct(
        ("event_id", S), ("issue_id", L), ("actor_id", L), ("action", S), ("action_specific", S),
        ("created_at", T),
    ),
    "posts": _struct(
        ("id", L), ("post_type_id", L), ("parent_id", L), ("accepted_answer_id", L),
        ("creation_date", S), ("score", L), ("view_count", L), ("body", S), ("owner_user_id", L),
        ("owner_display_name", S), ("last_editor_user_id", L), ("last_edit_date", S),
        ("last_activity_date", S), ("title", S), ("tags", S), ("answer_count", L),
        ("comment_count", L), ("favorite_count", L), ("closed_date", S), ("community_owned_date", S),
    ),
    "weblog": _struct(("line", S)),
    "accounts": _struct(("line", S)),
}

REPOSITORY_TABLES = (
    "users", "projects", "project_languages", "commits",
    "pull_requests", "pull_request_history", "issues", "issue_events",
)
"""The eight tables of the code-hosting dump, in cleaning order."""

DUMP_TABLES = REPOSITORY_TABLES + ("posts",)
ALL_RAW_TABLES = DUMP_TABLES + ("weblog", "accounts")

CLEANED_SCHEMAS: dict[str, StructType] = {
    "users": _struct(("user_id", L), ("year", I)),
    "projects": _struct(("project_id", L), ("owner_id", L), ("language", S), ("year", I)),
    "project_languages": _struct(("project_id", L), ("language", S), ("year", I)),
    "commits": _struct(
        ("commit_id", L), ("author_id", L), ("committer_id", L), ("project_id", L), ("year", I),
    ),
    "pull_requests": _struct(
        ("pr_id", L), ("head_project_id", L), ("project_id", L), ("head_commit_id", L),
        ("base_commit_id", L), ("pr_number", L),
    ),
    "pull_request_history": _struct(
        ("event_id", L), ("pr_id", L), ("action", S), ("actor_id", L), ("year", I),
    ),
    "issues": _struct(("issue_id", L), ("project_id", L), ("issue_number", L), ("year", I)),
    "issue_events": _struct(("event_id", L), ("issue_id", L), ("action", S), ("year", I)),
    "posts": _struct(
        ("post_id", L), ("post_type", L), ("owner_id", L), ("score", L), ("answer_count", L),
        ("created_at", T), ("closed_at", T), ("language", S), ("year", I),
    ),
}

POST_XML_ATTRIBUTES = (
    ("Id", "id"), ("PostTypeId", "post_type_id"), ("OwnerUserId", "owner_user_id"),
    ("Score", "score"), ("AnswerCount", "answer_count"), ("CreationDate", "creation_date"),
    ("ClosedDate", "closed_date"), ("Tags", "tags"),
)
"""XML attribute names of a post row and the raw column each one fills, for the attributes cleaning uses."""


def metric_schema(measure: str) -> StructType:
    """Schema of a single-metric report: ``(year, language, measure)``."""
    return _struct(("year", I), ("language", S), (measure, L))
