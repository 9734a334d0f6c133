"""Sequential pattern mining on the pages visited in each session."""

from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.mining.baskets import compute_min_support
from shoptrail.operators.ordered import with_running_sum
from shoptrail.operators.skew import lookup_join
from shoptrail.plans.trails import PAGE_WINDOW, build_session_steps
from shoptrail.workspace import materialize

# Maximum pattern length. Pruning a long session preserves patterns up to this length.
MAX_LENGTH = 4
# Sessions with more steps than this are pruned before mining.
LONG_SESSION_THRESHOLD = 1000
# PrefixSpan processes a prefix in a single task once its projected database has at most this many items.
_ITEMS_PER_TASK = 1_000_000


def prune_session_steps(steps: DataFrame) -> DataFrame:
    """Prune each session's steps while preserving all subsequences of up to four pages.

    A match can always start at the first visit to its first page and end at the last visit to its last page,
    with its second page as early and its third as late as possible. First and last visits therefore split the
    session into segments, and only each page's first and last step within a segment are needed. For P pages this
    leaves about 4 * P * P steps, regardless of session length.
    """
    join_keys = ["session_id", "page_id", "second"]
    boundaries = (
        steps.groupBy("session_id", "page_id")
        .agg(
            F.array_distinct(F.array(F.min("second"), F.max("second"))).alias("visits")
        )
        .select(
            "session_id",
            "page_id",
            F.explode("visits").alias("second"),
            F.lit(1).alias("is_cut"),
        )
    )
    flagged_steps = steps.join(boundaries, join_keys, "left").fillna({"is_cut": 0})
    step = F.struct("second", "repeats")
    return (
        with_running_sum(flagged_steps, PAGE_WINDOW, "stretch", F.col("is_cut"))
        .groupBy("session_id", "page_id", "stretch", "is_cut")
        .agg(F.array_distinct(F.array(F.min(step), F.max(step))).alias("kept"))
        .select("session_id", "page_id", F.inline("kept"))
    )


def frequent_page_sequences(
    actions: DataFrame,
    min_count: int = 5,
    min_share: Fraction = Fraction(1, 20),
    long_session: int = LONG_SESSION_THRESHOLD,
) -> DataFrame:
    """Mine sessions for frequent sequences of two to four pages, allowing gaps between the pages."""
    steps = materialize(build_session_steps(actions))
    sessions = materialize(steps.groupBy("session_id").count())
    num_sessions = sessions.count()
    count_threshold, min_support = compute_min_support(
        num_sessions, min_count, min_share
    )

    long_session_ids = materialize(
        sessions.filter(F.col("count") > long_session).select("session_id")
    )
    page_support = steps.groupBy("page_id").agg(
        F.count_distinct("session_id").alias("sessions")
    )
    frequent_pages = materialize(
        page_support.filter(F.col("sessions") >= count_threshold).select("page_id")
    )
    long_steps = lookup_join(
        lookup_join(steps, long_session_ids, ["session_id"]),
        frequent_pages,
        ["page_id"],
    )
    pruned = prune_session_steps(materialize(long_steps))
    combined = (
        lookup_join(steps, long_session_ids, ["session_id"], "left_anti")
        .select(pruned.columns)
        .unionByName(pruned)
    )
    visit = F.expr(
        f"struct(second, page_id, int(least(repeats, {MAX_LENGTH})) AS repeats)"
    )
    sequences = materialize(
        combined.groupBy("session_id")
        .agg(F.sort_array(F.collect_list(visit)).alias("visits"))
        .selectExpr(
            "flatten(transform(visits, v -> array_repeat(array(v.page_id), v.repeats))) AS sequence"
        )
    )
    prefix_span = PrefixSpan(
        minSupport=min_support,
        maxPatternLength=MAX_LENGTH,
        maxLocalProjDBSize=_ITEMS_PER_TASK,
    )
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .filter(f"size(sequence) > 1 AND freq >= {count_threshold}")
        .selectExpr(
            "array_join(flatten(sequence), ',') AS page_ids",
            "size(sequence) AS sequence_length",
            "freq AS session_count",
            f"freq / {num_sessions} AS support",
        )
    )
