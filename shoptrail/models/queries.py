"""Queries that train each model on a folder of input tables, save it to the shared folder, then reload and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.models import (
    anomalies,
    click_fraud,
    forecast,
    next_page,
    product_vectors,
    recommendations,
    segments,
    session_orders,
)
from shoptrail.params import Period
from shoptrail.plans.categories import get_top_categories
from shoptrail.plans.ingest import load_actions, load_ad_clicks
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize, new_run_folder

# Action log models are trained on data before this date and applied to the rest.
TRAINING_END = "2024-01-22"
FORECAST_DAY = date(2024, 1, 28)
# Ad users whose id ends in one of these digits are held out from training and scored.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")


def session_order_model(
    spark: SparkSession, folder: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Predict each holdout session's probability of ordering from its first minute of activity."""
    users = read_table(spark, folder, "user_info")
    path = new_run_folder(spark, "session-order-model")
    examples = materialize(
        session_orders.build_session_examples(load_actions(spark, folder), users)
    )
    is_holdout = F.col("start") >= Period(training_end).first_second
    session_orders.train(examples.filter(~is_holdout), path)
    return session_orders.score(examples.filter(is_holdout), path)


def next_page_model(
    spark: SparkSession, folder: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Predict each next page in holdout sessions from the preceding two, and count correct predictions."""
    transitions = materialize(
        next_page.count_page_transitions(
            load_actions(spark, folder), Period(training_end).first_second
        )
    )
    path = new_run_folder(spark, "next-page-model")
    next_page.train(transitions.filter("is_earlier"), path)
    return next_page.evaluate(transitions.filter("NOT is_earlier"), path)


def product_recommendations(
    spark: SparkSession, folder: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Recommend ten products to each user that they have not clicked yet."""
    path = new_run_folder(spark, "recommendation-model")
    recommendations.train(load_actions(spark, folder, Period(end=training_end)), path)
    return recommendations.recommend(spark, path)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into eight segments by clicked category, and save each segment's mean vector."""
    assignments = segments.assign_segments(
        segments.compute_category_shares(load_actions(spark, folder))
    )
    means = segments.compute_segment_means(assignments)
    path = new_run_folder(spark, "segment-means")
    means.write.parquet(path)
    return segments.with_distances(
        assignments, spark.read.schema(means.schema).parquet(path)
    )


def similar_products_learned(spark: SparkSession, folder: str) -> DataFrame:
    """Learn and save product embeddings, and return the five most similar products for each product."""
    vectors = product_vectors.learn_vectors(load_actions(spark, folder))
    path = new_run_folder(spark, "product-vectors")
    vectors.write.parquet(path)
    return product_vectors.find_nearest_products(
        spark.read.schema(vectors.schema).parquet(path)
    )


def session_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every session for signs of automation, and flag those that reports should exclude."""
    return anomalies.score_sessions(
        anomalies.build_session_features(load_actions(spark, folder))
    )


def category_top10_without_crawlers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories excluding flagged sessions, to show how much crawlers affect the ranking."""
    actions = load_actions(spark, folder)
    return get_top_categories(
        anomalies.drop_suspect_sessions(actions, session_anomaly_scores(spark, folder))
    )


def click_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score holdout ad users by how closely their click patterns match blacklisted users."""
    blacklist = read_table(spark, folder, "ad_blacklist")
    path = new_run_folder(spark, "click-fraud-model")
    user_features = materialize(
        click_fraud.build_user_features(load_ad_clicks(spark, folder), blacklist)
    )
    is_holdout = F.substring("user_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES)
    click_fraud.train(user_features.filter(~is_holdout), path)
    return click_fraud.score(user_features.filter(is_holdout), path)


def ad_click_forecast(
    spark: SparkSession, folder: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast each area's hourly ad clicks for ``day`` from the previous six days, alongside the actual counts."""
    return forecast.forecast_hourly_clicks(load_ad_clicks(spark, folder), day)
