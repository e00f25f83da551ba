"""A ranking of language communities by how friendly they are to people who ask or contribute."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langpulse.plans.repositories import LANGUAGE_PANEL_SQL

SIGNS = {
    "answered_share": "1 - sum(so_unanswered_questions) / sum(so_num_questions)",
    "answers_per_question": "sum(so_num_answers) / sum(so_num_questions)",
    "score_per_question": "sum(so_total_score) / sum(so_num_questions)",
    "users_per_project": "sum(num_users) / sum(num_projects)",
    "pull_requests_per_project": "coalesce(sum(num_pull_req), 0) / sum(num_projects)",
    "settled_issues": "-coalesce(sum(num_pending_issues), 0) / sum(num_projects)",
}
"""What counts as friendly, from the yearly panel; more is better in each.

Questions get answers, several of them, and votes; projects attract people, receive their pull
requests, and don't leave issues pending (which count negatively). The panel's response time is left
out, because it measures how soon questions are closed.
"""


def language_friendliness(panel: DataFrame) -> DataFrame:
    """Every language of the joint yearly panel with its signs, its score from 0 to 1, and its rank.

    A language's place in each sign is the share of the other languages that it beats. The score is
    the mean place over the signs it has: one that nobody asks about is judged by its projects alone.
    The windows hold one row per language.
    """
    signs = panel.groupBy("language").agg(*(F.expr(formula).alias(name) for name, formula in SIGNS.items()))
    place = lambda name: F.when(F.col(name).isNotNull(), F.percent_rank().over(
        Window.partitionBy(F.col(name).isNull()).orderBy(name)))
    placed = signs.select("*", *(place(name).alias(f"{name}_place") for name in SIGNS))
    places = [F.col(f"{name}_place") for name in SIGNS]
    total = reduce(add, (F.coalesce(p, F.lit(0.0)) for p in places))
    known = reduce(add, (p.isNotNull().cast("int") for p in places))
    # Rounded, so that equal scores tie whatever their last bits are.
    scored = placed.select("language", F.round(total / known, 9).alias("friendliness"), *SIGNS)
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("friendliness"), "language"))
    return scored.select(rank.alias("rank"), "*")


# Equivalent SQL (DuckDB) over the raw tables, for tests -------------------------------------

_PLACES = {name: f"CASE WHEN {name} IS NOT NULL THEN percent_rank() OVER (PARTITION BY {name} IS NULL ORDER BY {name}) END"
           for name in SIGNS}

LANGUAGE_FRIENDLINESS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY friendliness DESC NULLS LAST, language) AS INT) AS rank,
       language, friendliness, {', '.join(SIGNS)}
FROM (SELECT *, round(list_avg([{', '.join(_PLACES.values())}]), 9) AS friendliness
      FROM (SELECT language, {', '.join(f'{formula} AS {name}' for name, formula in SIGNS.items())}
            FROM ({LANGUAGE_PANEL_SQL}) GROUP BY language))"""
