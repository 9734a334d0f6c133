"""Click fraud detection that scores ad users by how closely their click patterns match blacklisted users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR, MINUTE, time_bucket_index
from shoptrail.models.classifier import Classifier
from shoptrail.plans.ads import USER_AD_KEYS, count_clicks
from shoptrail.workspace import materialize

# Clicks before this UTC hour count as night clicks.
_NIGHT_END_HOUR = 6

FEATURES = (
    "ln(click_count)",
    "ln(peak)",
    "ln(places)",
    "ln(active_days)",
    "ads / click_count",
    "places / click_count",
    "active_hours / click_count",
    "active_minutes / click_count",
    "night_clicks / click_count",
)


def build_user_features(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute click volume, concentration and burstiness features per user; ``label`` is 1 if blacklisted."""
    clicks = materialize(clicks.select(*USER_AD_KEYS, "area", "city", "second"))
    ad_stats = (
        count_clicks(clicks, USER_AD_KEYS)
        .groupBy("user_id")
        .agg(F.max("click_count").alias("peak"), F.count_distinct("ad_id").alias("ads"))
    )
    location_stats = clicks.groupBy("user_id").agg(
        F.count_distinct("area", "city").alias("places")
    )
    minute_bitmask = F.expr(
        f"bit_or(shiftleft(1L, int(second % {HOUR} div {MINUTE}))) AS minute_bits"
    )
    activity_stats = (
        clicks.groupBy(
            "user_id", "click_date", time_bucket_index("second", HOUR).alias("hour")
        )
        .agg(F.count("*").alias("clicks"), minute_bitmask)
        .groupBy("user_id")
        .agg(
            F.expr("sum(clicks) AS click_count"),
            F.expr("size(collect_set(click_date)) AS active_days"),
            F.expr("count(*) AS active_hours"),
            F.expr("sum(bit_count(minute_bits)) AS active_minutes"),
            F.expr(
                f"sum(if(hour % 24 < {_NIGHT_END_HOUR}, clicks, 0)) AS night_clicks"
            ),
        )
    )
    labels = blacklist.selectExpr("user_id", "1 AS label")
    return (
        activity_stats.join(ad_stats, "user_id")
        .join(location_stats, "user_id")
        .join(labels, "user_id", "left")
        .fillna({"label": 0})
    )


def train(user_features: DataFrame, path: str) -> None:
    """Train a classifier and save it to the new folder ``path``."""
    Classifier(FEATURES, path, regularization=0.003).train(user_features)


def score(user_features: DataFrame, path: str) -> DataFrame:
    """Return the saved model's ``score`` for each user; higher is more suspicious."""
    return (
        Classifier(FEATURES, path)
        .score(user_features)
        .select("user_id", "label", "click_count", "score")
    )
