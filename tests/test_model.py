"""The unanswered-question model: its splits cover every question once, and on held-out questions it is
not significantly worse than the majority-class guess."""

from __future__ import annotations

import math

from langpulse import jobs


def test_model_splits_and_held_out_accuracy(spark, sf001, duck, out):
    scores = {r.split: r for r in jobs.unanswered_question_model(spark, sf001, out=out).collect()}
    assert set(scores) == {"train", "held_out"}
    questions = duck.execute("""
        SELECT count(*) FROM (
          SELECT DISTINCT id, post_type_id, answer_count FROM posts p
          WHERE last_activity_date = (SELECT max(last_activity_date) FROM posts q WHERE q.id = p.id))
        WHERE post_type_id = 1 AND answer_count IS NOT NULL""").fetchall()[0][0]
    assert scores["train"].num_questions + scores["held_out"].num_questions == questions
    held = scores["held_out"]
    majority = max(held.unanswered_rate, 1 - held.unanswered_rate)
    standard_error = math.sqrt(majority * (1 - majority) / held.num_questions)
    assert held.accuracy >= majority - 2 * standard_error
    assert 0.0 <= held.auc <= 1.0
