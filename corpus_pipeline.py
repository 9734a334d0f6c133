"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the Spark session, the previous stage's output and the input table directory. It selects only the
``documents`` columns and returns an empty DataFrame for empty input. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import leaks, mixing, near_duplicates, quality, queries, shards
from shoptrail.llm.min_max_hash import SimilaritySettings
from shoptrail.workspace import ScratchSpace, materialize


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*queries.COLUMNS["documents"])


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts the quality classifier rejects, including null and empty ones. Identical texts get the same result."""
    return quality.filter_by_quality(
        _select_document_columns(docs),
        queries.quality_model(spark, sf_dir),
        queries.QUALITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per group with 80% shingle overlap. Rows with no id or no words are kept."""
    return near_duplicates.drop_near_duplicates(
        _select_document_columns(docs), SimilaritySettings(percent=80, shingle_words=5)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage, regardless of id. Null and empty texts are kept."""
    return leaks.drop_contaminated(
        _select_document_columns(docs),
        queries.read_corpus_table(spark, sf_dir, "benchmark"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its mixture weight. Repeated rows keep their id."""
    return mixing.mix_corpus(_select_document_columns(docs), queries.training_mixture())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicate and all-null rows."""
    return shards.interleave_shards(_select_document_columns(docs), queries.SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    with ScratchSpace() as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))
