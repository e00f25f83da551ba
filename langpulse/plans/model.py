"""Predicting whether a new question will stay unanswered, from its tags, year and score.

Each question is taken at its latest version. Tags are hashed into a sparse
vector, the year is one-hot encoded and the score is used as is; a logistic
regression is trained with Spark MLlib, whose optimiser aggregates gradients
across partitions, so training scales with the cluster rather than one
machine. Questions are split into training and held-out sets by a hash of the
post id, so every version of a post lands on the same side and the split does
not change with partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.functions.columns import as_timestamp, calendar_year, tag_items
from langpulse.operators.versions import latest_versions

HOLDOUT_BUCKETS = 5
"""One post id hash bucket in this many is held out for evaluation."""


def question_examples(raw_posts: DataFrame) -> DataFrame:
    """Latest version of each question with a known answer count: features and the label."""
    cols = ["id", "post_type_id", "creation_date", "score", "tags", "answer_count", "last_activity_date"]
    latest = latest_versions(raw_posts.select(*cols), ["id"], "last_activity_date")
    questions = latest.where((F.col("post_type_id") == 1) & F.col("answer_count").isNotNull())
    return questions.select(
        "id",
        F.coalesce(tag_items("tags"), F.array().cast("array<string>")).alias("tag_list"),
        F.coalesce(calendar_year(as_timestamp("creation_date")), F.lit(0)).cast("string").alias("year_text"),
        F.coalesce(F.col("score"), F.lit(0)).cast("double").alias("score"),
        (F.col("answer_count") == 0).cast("double").alias("label"),
        (F.pmod(F.xxhash64("id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
    )


def unanswered_pipeline(num_tag_features: int = 1 << 16, max_iter: int = 20) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="tag_list", outputCol="tag_vec", numFeatures=num_tag_features),
        StringIndexer(inputCol="year_text", outputCol="year_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="year_idx", outputCol="year_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["tag_vec", "year_vec", "score"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
    ])


def train_unanswered_model(examples: DataFrame) -> PipelineModel:
    return unanswered_pipeline().fit(examples.where(~F.col("held_out")))


def evaluate(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Per split: questions, share unanswered, accuracy and area under the ROC curve."""
    scored = model.transform(examples)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    frames = []
    for name, held in (("train", False), ("held_out", True)):
        part = scored.where(F.col("held_out") == held)
        stats = part.agg(
            F.count(F.lit(1)).alias("num_questions"),
            F.avg("label").alias("unanswered_rate"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        )
        area = auc.evaluate(part) if not part.isEmpty() else None
        frames.append(stats.select(F.lit(name).alias("split"), "*", F.lit(area).cast("double").alias("auc")))
    return reduce(DataFrame.unionByName, frames)
