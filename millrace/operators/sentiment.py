"""Train, apply and evaluate a naive Bayes sentiment classifier."""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    count,
    count_if,
    exp,
    explode,
    lit,
    regexp_extract_all,
    try_divide,
    when,
    zeroifnull,
)

from millrace.functions.columns import col
from millrace.functions.text import fold_case
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import with_running_total
from millrace.storage import materialize

# Weights are exact decimals so that their sum does not depend on summation order.
_WEIGHT_TYPE = "decimal(14,10)"

# A token is a word, a single symbol, or a single character of a script written without spaces.
_UNSEGMENTED_CHAR_CLASSES = r"\p{So}\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_TOKEN_PATTERN = rf"[{_UNSEGMENTED_CHAR_CLASSES}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSEGMENTED_CHAR_CLASSES}]]+"


@dataclass(frozen=True)
class SentimentModel:
    """Positive-class log odds: a ``prior`` and a table with a ``weight`` per ``token``."""

    prior: float
    weights: DataFrame

    def score(self, df: DataFrame, key: str, text_column: str, name: str) -> DataFrame:
        """Add the probability that each text is positive. ``key`` must be unique in ``df``."""
        tokens = df.select(
            col(key).alias("text_key"), _explode_distinct_tokens(text_column)
        )
        weighted_tokens = lookup_join(
            tokens, self.weights, "token", "inner", hot_in=tokens
        )
        weight_sums = (
            weighted_tokens.groupBy("text_key")
            .agg(F.sum("weight").cast("double"))
            .toDF(key, name)
        )
        log_odds = self.prior + zeroifnull(col(name))
        return df.join(weight_sums, key, "left").withColumn(
            name, 1 / (1 + exp(-log_odds))
        )


def fit_sentiment(
    train_df: DataFrame, text_column: str, label_column: str
) -> SentimentModel:
    """Fit a naive Bayes model to texts labelled 1 (positive) or 0; every token gets a weight.

    If either class has no tokens in the training data, the model scores every text as 0.5.
    """
    class_counts = [
        count_if(col(label_column) == 1).alias("good"),
        count_if(col(label_column) == 0).alias("bad"),
    ]
    tokens = train_df.select(col(label_column), _explode_distinct_tokens(text_column))
    counts = materialize(tokens.groupBy("token").agg(*class_counts))
    vocab_size, positive_tokens, negative_tokens = counts.agg(
        count("*"), F.sum("good"), F.sum("bad")
    ).first()
    if not (positive_tokens and negative_tokens):
        return SentimentModel(0.0, counts.select("token", lit(0).alias("weight")))
    likelihood_ratio = (
        (F.col("good") + 1)
        / (F.col("bad") + 1)
        * ((negative_tokens + vocab_size) / (positive_tokens + vocab_size))
    )
    positive_texts, negative_texts = train_df.agg(*class_counts).first()
    weights = counts.select(
        "token", F.log(likelihood_ratio).cast(_WEIGHT_TYPE).alias("weight")
    )
    return SentimentModel(log(positive_texts / negative_texts), weights)


def evaluate_binary_classifier(
    df: DataFrame, score_column: str, label_column: str
) -> DataFrame:
    """Return the number of ``positives`` and ``negatives``, the ``accuracy`` and the ``roc_auc``.

    ROC AUC is the probability that a positive example scores higher than a negative one, with ties
    counting as half. It is computed exactly from the label counts per distinct score.
    """
    is_positive = col(label_column) == 1
    counts = df.groupBy(col(score_column)).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    concordant_pairs = positives * (F.col("below") + negatives / 2)
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    correct_count = when(col(score_column) >= 0.5, positives).otherwise(negatives)
    return with_running_total(counts, "negatives", score_column).agg(
        zeroifnull(F.sum(positives)).alias("positives"),
        zeroifnull(F.sum(negatives)).alias("negatives"),
        try_divide(F.sum(correct_count), F.sum(positives + negatives)).alias(
            "accuracy"
        ),
        try_divide(F.sum(concordant_pairs), total_pairs).alias("roc_auc"),
    )


def tokenize(text: Column) -> Column:
    """Split text into case-folded tokens."""
    return regexp_extract_all(
        fold_case(coalesce(text, lit(""))), lit(_TOKEN_PATTERN), 0
    )


def _explode_distinct_tokens(text_column: str) -> Column:
    return explode(array_distinct(tokenize(col(text_column)))).alias("token")
