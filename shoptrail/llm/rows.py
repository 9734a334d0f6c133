"""Spark helpers shared by the operators: row keys, deterministic random values and bounded training samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import to_utf8
from shoptrail.operators.skew import lookup_join
from shoptrail.workspace import materialize


def column_named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def deterministic_uniform(*cols: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``cols``, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. The struct makes joins null-safe."""
    return F.struct("doc_id", F.xxhash64(to_utf8("text")).alias("text_hash")).alias(
        "key"
    )


def wrap_in_struct(df: DataFrame, key: Column, *exclude_cols: str) -> DataFrame:
    """Select ``key`` and nest the input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    nested_cols = map(column_named, df.drop(*exclude_cols).columns)
    return df.select(key.alias("key"), F.struct(*nested_cols).alias("row"))


def sample_excerpt(text_col: str, max_bytes: int) -> Column:
    """Return up to ``max_bytes`` of a text, starting at a hash-based offset, to cap the size of a training example."""
    text_bytes = to_utf8(text_col)
    num_offsets = F.greatest(F.length(text_bytes) - max_bytes, F.lit(0)) + 1
    return F.substring(
        text_bytes,
        F.pmod(F.xxhash64(text_bytes), num_offsets).cast("int") + 1,
        max_bytes,
    )


def count_labels(df: DataFrame) -> DataFrame:
    """Materialize the row count (``population``) and approximate distinct count (``variety``) per non-null label."""
    counts = F.count("*").alias("population"), F.approx_count_distinct(
        F.xxhash64(*df.columns)
    ).alias("variety")
    return materialize(df.filter("label IS NOT NULL").groupBy("label").agg(*counts))


def sample_per_label(
    df: DataFrame, label_counts: DataFrame, max_rows: int
) -> DataFrame:
    """Sample the ``max_rows`` distinct rows with the lowest hashes per ``label``, ranked from 1 in ``place``.

    A hash threshold derived from :func:`count_labels` prefilters to a few times that many rows before any shuffle.
    """
    hashed = lookup_join(
        df.withColumn("lot", deterministic_uniform(*df.columns)),
        label_counts,
        ["label"],
    )
    candidates = hashed.filter(
        F.col("lot") * F.col("variety") < 4 * max_rows + 32
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    return candidates.select(*df.columns, rank.alias("place")).filter(
        F.col("place") <= max_rows
    )
