"""Test that the sentiment model uses the full training vocabulary, including rare words."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from millrace.operators.sentiment import fit_sentiment
from tests.support.tables import rows, table


def test_rare_word_affects_score_in_large_vocabulary(spark):
    word = concat(lit("w"), col("id") % 70_000)
    label = col("id") < 70_000
    common_df = spark.range(140_000).select(
        word.alias("text"), label.cast("int").alias("label")
    )
    rare_df = table("text string, label int", ("splendid", 1), ("dreadful", 0))
    model = fit_sentiment(common_df.union(rare_df), "text", "label")
    texts_df = table(
        "n int, text string", *enumerate(["Dreadful", "unseen", "SPLENDID", None])
    )
    scores = rows(model.score(texts_df, "n", "text", "score"), "n", F.round("score", 3))
    assert scores == [(0, 0.333), (1, 0.5), (2, 0.667), (3, 0.5)]
