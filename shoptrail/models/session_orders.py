"""Conversion model that predicts from a session's early activity whether it will lead to an order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import CLICK, ORDER, PAY, SEARCH
from shoptrail.functions.times import MINUTE
from shoptrail.models.classifier import Classifier
from shoptrail.operators.ordered import with_group_aggregate
from shoptrail.operators.skew import lookup_join
from shoptrail.params import PURCHASE_PATH
from shoptrail.plans.dimensions import with_demographics
from shoptrail.plans.ingest import filter_session_actions
from shoptrail.plans.trails import PAGE_WINDOW, hour_number
from shoptrail.workspace import materialize

_ACTION_KINDS = (CLICK, SEARCH, ORDER, PAY)

# Weight, in sessions, of the 25% prior used to smooth each user's order rate.
_PRIOR_SESSIONS = 4

FEATURES = (
    *(
        f"log1p({name})"
        for name in (
            "actions",
            *(f"{kind}_count" for kind in _ACTION_KINDS),
            "span",
            "stage",
            "on_path",
        )
    ),
    *(f"age_band = {band}" for band in range(10, 100, 10)),
    "gender = 'f'",
    "gender = 'm'",
    f"(other_orders + {_PRIOR_SESSIONS / 4}) / (other_sessions + {_PRIOR_SESSIONS})",
)


def build_session_examples(
    actions: DataFrame, users: DataFrame, observation_seconds: int = MINUTE
) -> DataFrame:
    """Build one example per session from its first ``observation_seconds``; ``label`` is 1 if it orders after that."""
    session_actions = filter_session_actions(actions).withColumn("hour", hour_number())
    session_actions = with_group_aggregate(
        session_actions, PAGE_WINDOW, "start", F.min, F.col("second")
    ).selectExpr(
        "*",
        f"second - start <= {observation_seconds} AS early",
        f"array_position(array({', '.join(f'{page}L' for page in PURCHASE_PATH)}), page_id) AS stage",
    )
    aggregates = [
        f"int(bool_or(kind = '{ORDER}' AND NOT early)) AS label",
        "min(if(early, user_id, NULL)) AS user_id",
        "count_if(early) AS actions",
        *(
            f"count_if(early AND kind = '{kind}') AS {kind}_count"
            for kind in _ACTION_KINDS
        ),
        "max(if(early, second - start, 0)) AS span",
        "max(if(early, stage, 0)) AS stage",
        "count_if(early AND stage > 1) AS on_path",
    ]
    return with_demographics(
        session_actions.groupBy("session_id", "start").agg(*map(F.expr, aggregates)),
        users,
    )


def train(sessions: DataFrame, path: str) -> None:
    """Train a classifier and save it, with per-user session and order counts, under the new folder ``path``.

    Each session is excluded from its own user's counts (leave-one-out) to prevent target leakage.
    """
    user_history = sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"), F.sum("label").alias("orders")
    )
    user_history.write.parquet(f"{path}/user_records")
    examples = lookup_join(sessions, _read_user_records(sessions, path), ["user_id"])
    examples = examples.selectExpr(
        "*", "sessions - 1 AS other_sessions", "orders - label AS other_orders"
    )
    Classifier(FEATURES, f"{path}/classifier").train(materialize(examples))


def _read_user_records(sessions: DataFrame, path: str) -> DataFrame:
    reader = sessions.sparkSession.read.schema(
        "user_id bigint, sessions bigint, orders bigint"
    )
    return reader.parquet(f"{path}/user_records")


def score(sessions: DataFrame, path: str) -> DataFrame:
    """Return the saved model's ``score`` for sessions that it was not trained on."""
    examples = lookup_join(
        sessions, _read_user_records(sessions, path), ["user_id"], "left"
    ).selectExpr(
        "*",
        "coalesce(sessions, 0) AS other_sessions",
        "coalesce(orders, 0) AS other_orders",
    )
    return (
        Classifier(FEATURES, f"{path}/classifier")
        .score(examples)
        .select("session_id", "label", "score")
    )
