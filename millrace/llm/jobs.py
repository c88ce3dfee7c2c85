"""Predefined jobs over the corpus tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each job applies one operator to a full table using the standard corpus preparation settings.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from millrace.functions.columns import holds
from millrace.llm.bpe import decode_documents, encode_documents
from millrace.llm.html_extraction import extract_main_text, fit_page_model
from millrace.llm.language import fit_language_model, identify_language
from millrace.llm.mixing import mix_sources
from millrace.llm.page_layouts import generate_labelled_pages
from millrace.llm.quality_classifier import (
    fit_quality_model,
    quality_score,
    text_statistics,
)
from millrace.llm.quality_rules import apply_quality_rules, fit_line_model
from millrace.llm.repeats import remove_duplicate_substrings
from millrace.llm.search import quantize_vector, top_inner_products
from millrace.llm.sharding import shard_documents
from millrace.llm.simhash import near_duplicate_groups
from millrace.llm.vocabulary import Ranks, read_ranks
from millrace.operators.joins import lookup_join
from millrace.storage import resolve_output_dir, materialize

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
REPEAT_BYTES = 400
PASSAGE_WORDS = 50
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_corpus_ranks(tokenizer_dir: str | None = None) -> Ranks:
    """Load the corpus's BPE vocabulary from a local directory, defaulting to ``$TOKENIZER_DIR``."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks = load_corpus_ranks(tokenizer_dir)
    encoded = encode_documents(
        _read_document_texts(spark, data_dir), ranks
    ).withColumns(
        {
            "n_tokens": size("token_ids").cast("bigint"),
            "ids_sha256": sha2(
                concat_ws(" ", col("token_ids").cast("array<string>")), 256
            ),
        }
    )
    decoded = decode_documents(encoded, ranks)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic and corpus pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, fit_page_model(generate_labelled_pages(spark), pages)
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def document_shards(
    spark: SparkSession,
    data_dir: str,
    max_bytes: int = 32 << 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Write documents to size-bounded shard files and read back each document's assignment."""
    sharding = shard_documents(
        read_corpus_table(spark, data_dir, "documents"), max_bytes
    )
    written = sharding.write(f"{resolve_output_dir(spark, output_dir)}/document_shards")
    assignments = written.rows.select("doc_id", "hash", "n_bytes", "shard")
    return lookup_join(assignments, written.shards.drop("prefix"), "shard")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the ids from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repetitions, and flag whether to keep it."""
    docs = _read_document_texts(spark, data_dir)
    return apply_quality_rules(docs, fit_line_model(docs)).drop("text", "content_lines")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_document_texts(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate-passage statistics per document, with a digest of the deduplicated text.

    Duplicates of at least ``REPEAT_BYTES`` bytes are removed. The last two columns report those of
    at least ``PASSAGE_WORDS`` words, including some below the byte threshold for removal.
    """
    deduplicated = remove_duplicate_substrings(
        _read_document_texts(spark, data_dir), REPEAT_BYTES, report_words=PASSAGE_WORDS
    )
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    n_words = aggregate(
        "repeated_words", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_words.cast("bigint").alias("n_passage_words"),
        (size("repeated_words") > 0).alias("has_repeated_passage"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix across all copies."""
    mixed = mix_documents(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Apply :func:`mix_sources` with the corpus's weights and budget."""
    return mix_sources(docs, SOURCE_WEIGHTS, budget=MIX_BUDGET, max_epochs=MAX_EPOCHS)


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` matches for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", scale).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document with trees trained on ``labels``, holding out a fifth of the ids."""
    is_held_out = _in_fold(0, of=5)
    docs = _read_document_texts(spark, data_dir)
    features = materialize(docs.select("doc_id", text_statistics().alias("statistics")))
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    train_labels = labels.filter(~is_held_out).distinct()
    train_df = lookup_join(features, train_labels, "doc_id", "inner", hot_in=features)
    score = quality_score(
        fit_quality_model(train_df, "statistics", "quality"), "statistics"
    )
    scored = features.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


JOBS = {
    job.__name__: job
    for job in (
        bpe_round_trip,
        page_main_text,
        document_shards,
        line_quality_rules,
        language_id,
        simhash_groups,
        source_mix,
        repeated_passages,
        nearest_embeddings,
        quality_scores,
    )
}


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; null ids belong to no fold."""
    return holds(crc32(col("doc_id").cast("string")) % of == fold)
