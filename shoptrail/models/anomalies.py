"""Unsupervised anomaly detection that scores sessions by their deviation from typical human browsing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.ordered import with_lead_lag
from shoptrail.operators.skew import lookup_join
from shoptrail.plans.trails import PAGE_WINDOW, build_session_steps
from shoptrail.workspace import materialize

# Sessions with at least this score are flagged.
SUSPECT_SCORE = 5.0

# Averages over few transitions are noisy, so their z-scores are shrunk by n / (n + _PRIOR_TRANSITIONS).
_PRIOR_TRANSITIONS = 10
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor on the z-score denominator, so a near-constant feature can't dominate. All features are on a log scale.
_MIN_SPREAD = 0.25

_SHRINKAGE_EXPR = f"(action_count - 1) / (action_count - 1 + {_PRIOR_TRANSITIONS})"

# Anomaly reason -> (feature expression, template that converts its robust z-score into a signal strength).
_ANOMALY_SIGNALS = {
    "many_actions": ("ln(action_count)", "{z}"),
    "never_ends": ("log1p(duration_s)", "{z}"),
    "too_fast": ("log1p(typical_gap_s)", f"-{{z}} * {_SHRINKAGE_EXPR}"),
    "too_regular": ("gap_spread", f"-{{z}} * {_SHRINKAGE_EXPR}"),
    "odd_paths": ("path_surprise", f"{{z}} * {_SHRINKAGE_EXPR}"),
}


def build_session_features(actions: DataFrame) -> DataFrame:
    """Compute size, timing and navigation features for each session.

    ``typical_gap_s`` and ``gap_spread`` are the mean and standard deviation of the gaps between actions, computed
    on a log scale. ``path_surprise`` is the mean negative log probability of the session's page transitions. Those
    probabilities count each session once per distinct transition, so a crawler can't skew the baseline.
    """
    lead_columns = {"next_page": ("page_id", 1), "next_second": ("second", 1)}
    transition_keys = ["page_id", "next_page"]
    transitions = materialize(
        with_lead_lag(build_session_steps(actions), PAGE_WINDOW, lead_columns)
        .withColumn("gap", F.expr("coalesce(next_second - second, 0)"))
        .groupBy("session_id", *transition_keys)
        .agg(
            F.expr("sum(repeats) AS actions"),
            F.expr("count(next_page) AS moves"),
            F.expr("sum(gap) AS seconds"),
            F.expr("sum(log1p(gap)) AS logs"),
            F.expr("sum(pow(log1p(gap), 2)) AS squares"),
        )
    )
    probability = F.col("count") / F.sum("count").over(Window.partitionBy("page_id"))
    surprisals = (
        transitions.filter("moves > 0")
        .groupBy(*transition_keys)
        .count()
        .select(*transition_keys, (-F.ln(probability)).alias("surprise"))
    )
    mean_log_gap = "try_divide(sum(logs), sum(actions) - 1)"
    return (
        lookup_join(transitions, materialize(surprisals), transition_keys, "left")
        .groupBy("session_id")
        .agg(
            F.expr("sum(actions) AS action_count"),
            F.expr("sum(seconds) AS duration_s"),
            F.expr(f"expm1({mean_log_gap}) AS typical_gap_s"),
            F.expr(
                f"sqrt(abs(try_divide(sum(squares), sum(actions) - 1) - pow({mean_log_gap}, 2))) AS gap_spread"
            ),
            F.expr("try_divide(sum(surprise * moves), sum(moves)) AS path_surprise"),
        )
    )


def score_sessions(features: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, the ``main_reason`` behind it, and ``is_suspect``.

    The score is the L2 norm of a session's weighted robust z-scores, counting only deviations that suggest
    automation. The z-scores use the median and interquartile range, which are robust to outliers such as crawlers.
    """
    features = materialize(features)
    quartile_exprs = (
        f"percentile_approx({feature}, array(0.25, 0.5, 0.75))"
        for feature, _ in _ANOMALY_SIGNALS.values()
    )
    baseline = features.filter("action_count > 2").selectExpr(*quartile_exprs).first()
    signal_exprs = []
    for (reason, (feature, template)), quartiles in zip(
        _ANOMALY_SIGNALS.items(), baseline
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        z = (
            f"(({feature} - {median}D) / {max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD)}D)"
            if quartiles
            else "0D"
        )
        signal_exprs.append(
            f"struct(greatest({template.format(z=z)}, 0D) AS strength, '{reason}' AS reason)"
        )
    return (
        features.selectExpr("*", f"array({', '.join(signal_exprs)}) AS evidence")
        .selectExpr(
            *features.columns,
            "sqrt(aggregate(evidence.strength, 0D, (total, x) -> total + x * x)) AS anomaly_score",
            "if(array_max(evidence).strength > 0, array_max(evidence).reason, NULL) AS main_reason",
        )
        .withColumn("is_suspect", F.col("anomaly_score") >= SUSPECT_SCORE)
    )


def drop_suspect_sessions(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """Remove the actions of flagged sessions so that reports exclude them."""
    suspect_sessions = materialize(scores.filter("is_suspect").select("session_id"))
    return lookup_join(actions, suspect_sessions, ["session_id"], "left_anti")
