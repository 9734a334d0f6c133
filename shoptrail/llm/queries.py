"""Queries that run the corpus operators with production parameters, given a SparkSession and a folder of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import (
    languages,
    leaks,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    repeats,
    shards,
    tokens,
)
from shoptrail.llm.batches import to_utf8
from shoptrail.llm.min_max_hash import SimilaritySettings
from shoptrail.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}
SHARDS = 24
# Size of the document id that a shard stores with each text.
RECORD_OVERHEAD_BYTES = 8
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``table`` from ``folder``, selecting the columns listed in ``COLUMNS``."""
    return spark.read.parquet(table_path(folder, table)).select(*COLUMNS[table])


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _n_bytes() -> Column:
    return F.length(to_utf8("text")).cast("long")


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding a 20% holdout set."""
    labels = read_corpus_table(spark, folder, "labels").filter(~_is_held_out(0, 5))
    return quality.train_quality_model(
        read_corpus_table(spark, folder, "documents"), labels
    )


def training_mixture() -> mixing.Mixture:
    """Return a mixture of 1.5x the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return mixing.Mixture(mixing.cyclic_weights([5, 2, 1]), budget=1.5, max_repeats=2)


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    return shards.interleave_shards(
        read_corpus_table(spark, folder, "documents"), SHARDS
    ).select(
        "doc_id",
        (_n_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(to_utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's spans of 50+ bytes repeated from an earlier one, with a digest of the remaining text."""
    return repeats.remove_repeats(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text"), 50
    ).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        (_n_bytes() - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% Jaccard similarity over five-word shingles."""
    return near_duplicates.find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), SimilaritySettings(percent=85)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets the quality threshold."""
    scored = quality.score_quality(
        read_corpus_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and whether it exceeds the context length.

    ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", _n_bytes().alias("n_bytes")
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return tokens.count_tokens(docs, tokenizer_path).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, using weights trained on pages whose markup identifies the article."""
    pages = read_corpus_table(spark, folder, "pages")
    weights = main_text.learn_weights(main_text.label_by_markup(pages))
    articles = main_text.extract_main_text(pages, weights)
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to the training mixture, with its source's size and target."""
    allocations = mixing.assign_copy_counts(
        read_corpus_table(spark, folder, "documents"), training_mixture()
    )
    return allocations.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination flag, number of matched items and minimum edit distance."""
    docs, benchmark = (
        read_corpus_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return leaks.find_leaks(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "array_min(leaks.edits) AS fewest_edits",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using models trained on all documents except a 25% holdout set."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _is_held_out(2, 4)
    predictions = languages.identify_languages(
        docs, languages.train_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


QUERIES = (
    page_articles,
    document_languages,
    quality_scores,
    near_duplicate_components,
    repeated_passages,
    benchmark_leaks,
    token_counts,
    source_mix,
    shard_manifest,
    embedding_neighbours,
)
