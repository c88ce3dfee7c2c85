"""Convert raw documents into a tokenized training mix.

Each stage consumes the full output of the previous stage. Results are materialized to shared
storage between stages, so losing an executor never requires recomputing more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from millrace.llm import jobs
from millrace.llm.bpe import encode_documents
from millrace.llm.mixing import explode_epochs
from millrace.llm.quality_rules import apply_quality_rules, fit_line_model
from millrace.llm.repeats import remove_duplicate_substrings
from millrace.llm.rows import transform_preserving_columns
from millrace.llm.simhash import drop_near_duplicates
from millrace.storage import materialize

# Fifty words of prose exceed this threshold, so duplicate passages of that length are removed.
PASSAGE_BYTES = 240


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    model = fit_line_model(docs)
    return transform_preserving_columns(
        docs, ["text"], lambda df: apply_quality_rules(df, model).filter("kept")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(
        docs, shingle_words=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, keeping all rows. Null or fully removed text becomes empty."""

    def deduplicate_text(df: DataFrame) -> DataFrame:
        deduped_text = col("kept_text")
        updated_columns = {
            "text": deduped_text,
            "n_chars": length(deduped_text).cast("bigint"),
        }
        return remove_duplicate_substrings(df, PASSAGE_BYTES).withColumns(
            updated_columns
        )

    return transform_preserving_columns(
        docs, ["doc_id", "text", "n_chars"], deduplicate_text
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the mix weights, preserving IDs and dropping rows with no words."""
    input_columns = ["doc_id", "text", "source"]
    return transform_preserving_columns(
        docs, input_columns, lambda df: explode_epochs(jobs.mix_documents(df))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row. Null text yields no tokens."""
    encoded_df = encode_documents(docs, jobs.load_corpus_ranks())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
