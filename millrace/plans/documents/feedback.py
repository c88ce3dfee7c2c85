"""Filter customer reviews and score their sentiment."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from millrace.functions.columns import alias_columns, any_of, holds
from millrace.functions.predicates import differs_from, has_all, is_allowed
from millrace.functions.text import contains_any
from millrace.operators.sentiment import fit_sentiment, evaluate_binary_classifier
from millrace.plans.tables import RUN_DATE, read_table
from millrace.sinks.exports import export_json
from millrace.storage import checkpoint, resolve_output_dir

# English and Russian keywords that indicate a comment is reporting damage.
DAMAGE_KEYWORDS = ("broken", "сломано")
TRAIN_CUTOFF_DATE = dt.date(2025, 4, 1)


def feedback_document_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select reviews about promotions, open complaints or damage with no linked order."""
    conditions = {
        "is_promo": has_all("tags", ["new", "sale"]),
        "is_open_complaint": has_all("tags", ["negative"])
        & is_allowed("category", ["delivery", "quality"])
        & differs_from("status", "resolved"),
        "is_unlinked_damage": isnull("order_id")
        & contains_any("comment_text", DAMAGE_KEYWORDS),
    }
    filtered = read_table(spark, data_dir, "feedback_docs").filter(
        any_of(conditions.values())
    )
    return filtered.select(
        "feedback_id", "rating", "tags", *alias_columns(conditions)
    ).distinct()


def feedback_sentiment_score(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: dt.date = TRAIN_CUTOFF_DATE,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Score each comment's sentiment with a model trained on earlier, non-neutral reviews.

    Reviews with a non-neutral rating dated on or after ``train_before`` form the holdout set.
    The model's evaluation metrics on that set are exported as JSON.
    """
    rating = col("rating")
    label = when(rating.between(4, 5), 1).when(rating.between(1, 2), 0)
    is_training = holds(label.isNotNull() & (col("feedback_date") < train_before))
    reviews = checkpoint(
        read_table(spark, data_dir, "feedback_docs")
        .filter(col("comment_text") != "")
        .withColumns({"label": label, "is_training": is_training})
        .select("feedback_id", "label", "is_training", "comment_text")
        .distinct()
    )
    model = fit_sentiment(reviews.filter("is_training"), "comment_text", "label")
    predictions = model.score(reviews, "feedback_id", "comment_text", "sentiment_score")
    rounded_score = col("sentiment_score").cast("decimal(5,4)")
    scores = checkpoint(
        predictions.drop("comment_text").withColumn("sentiment_score", rounded_score)
    )
    holdout = scores.filter(isnotnull("label") & ~col("is_training"))
    metrics = evaluate_binary_classifier(holdout, "sentiment_score", "label")
    export_json(
        metrics, f"{resolve_output_dir(spark, output_dir)}/sentiment_quality", run_date
    )
    return scores
