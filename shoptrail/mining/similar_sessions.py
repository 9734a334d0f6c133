"""Find sessions that clicked nearly the same products, a sign of bot traffic."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ordered import SlicedWindowSpec, with_running_sum
from shoptrail.operators.pairs import generate_candidate_pairs
from shoptrail.operators.skew import lookup_join
from shoptrail.plans.products import filter_product_clicks
from shoptrail.workspace import materialize

# Products of similar frequency are hashed into this many bands, so a very large set is ranked across partitions.
_BANDS = 64


def _set_similarity_join(session_products: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar session pairs from materialized, distinct (``session_id``, ``product_id``) rows.

    This is an exact join using prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). With each set sorted rarest product first, similar sets must share a product in
    their prefixes, so popular products that would cause a quadratic number of pairs are rarely used as join keys.
    """
    numerator, denominator = threshold.as_integer_ratio()
    band = F.expr(
        f"floor(2 * log2(count(*))) * {_BANDS} + pmod(xxhash64(product_id), {_BANDS}) AS band"
    )
    banded = lookup_join(
        session_products,
        materialize(session_products.groupBy("product_id").agg(band)),
        ["product_id"],
    )
    frequency_window = SlicedWindowSpec(["session_id"], "band", ["product_id"])
    prefixes = materialize(
        with_running_sum(banded, frequency_window, "place", F.lit(1), total="size")
        .withColumn("rest", F.expr("size - place + 1"))
        .filter(f"rest * {denominator} >= size * {numerator}")
        .selectExpr(
            "product_id AS group",
            "struct(session_id, size, rest) AS item",
            # From this position on, too few products remain for the set to be the smaller one of a pair.
            f"rest * {numerator + denominator} < 2 * size * {numerator} AS passive",
        )
    )
    candidates = (
        generate_candidate_pairs(prefixes)
        .selectExpr(
            "item_a.session_id AS session_a",
            "item_b.session_id AS session_b",
            "item_a.size + item_b.size AS sizes",
            "least(item_a.rest, item_b.rest) AS best_overlap",
        )
        .filter(f"best_overlap * {numerator + denominator} >= sizes * {numerator}")
        .drop("best_overlap")
        .distinct()
    )
    return (
        candidates.join(
            session_products.withColumnRenamed("session_id", "session_a"), "session_a"
        )
        .join(
            session_products.withColumnRenamed("session_id", "session_b"),
            ["session_b", "product_id"],
        )
        .groupBy("session_a", "session_b", "sizes")
        .agg(F.count("*").alias("shared_products"))
        .filter(f"shared_products * {numerator + denominator} >= sizes * {numerator}")
        .withColumn("jaccard", F.expr("shared_products / (sizes - shared_products)"))
        .drop("sizes")
    )


def similar_sessions(
    actions: DataFrame, threshold: Fraction = Fraction(7, 10), min_products: int = 5
) -> DataFrame:
    """Return all session pairs whose sets of clicked products have a Jaccard similarity of at least ``threshold``.

    Bots produce many sessions with identical sets. These are deduplicated to one representative (``twin``) before
    the similarity join, and its matches are then expanded to the duplicate sessions.
    """
    session_clicks = filter_product_clicks(actions).filter("session_id IS NOT NULL")
    session_products = materialize(
        session_clicks.select("session_id", "product_id").distinct()
    )
    digest = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "product_id")).alias(f"half_{seed}")
            for seed in (1, 2)
        )
    )
    product_sets = session_products.groupBy("session_id").agg(
        digest.alias("digest"), F.count("*").alias("size")
    )
    product_sets = materialize(product_sets.filter(F.col("size") >= min_products))
    representatives = materialize(
        product_sets.groupBy("digest").agg(F.min("session_id").alias("twin"))
    )
    members = materialize(
        lookup_join(product_sets, representatives, ["digest"]).drop("digest")
    )

    deduped = lookup_join(
        session_products,
        representatives.selectExpr("twin AS session_id"),
        ["session_id"],
        "left_semi",
    )
    pairs = _set_similarity_join(materialize(deduped), threshold)
    for join_key, alias in (("session_a", "one"), ("session_b", "other")):
        pairs = lookup_join(
            members.selectExpr(f"twin AS {join_key}", f"session_id AS {alias}"),
            materialize(pairs),
            [join_key],
        )
    exact_matches = generate_candidate_pairs(
        members.selectExpr("twin AS group", "struct(session_id, size) AS item")
    )
    return pairs.selectExpr(
        "least(one, other) AS session_a",
        "greatest(one, other) AS session_b",
        "shared_products",
        "jaccard",
    ).union(
        exact_matches.selectExpr(
            "item_a.session_id", "item_b.session_id", "item_a.size", "1D"
        )
    )
