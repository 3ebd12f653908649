"""Features and models for buyers and their orders."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderstrata.functions.rules import is_valid_order
from orderstrata.jobs.exports import write_versioned_batch
from orderstrata.models import cancellation, forecast, segments
from orderstrata.plans import buyers
from orderstrata.plans.detail import coded_orders
from orderstrata.queries import RUN_CLOCK, RUN_DATE
from orderstrata.session import resolve_work_folder
from orderstrata.sources import files
from orderstrata.sources.shop import Shop

logger = logging.getLogger(__name__)

NEW_YEAR = datetime(RUN_CLOCK.year, 1, 1)
LAST_FULL_WEEK = RUN_DATE - timedelta(weeks=1)


def buyer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for each new order from its buyer's earlier orders, without data leakage."""
    return buyers.point_in_time_features(Shop(spark, data_dir).table("order_changes"))


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a group that likely belongs to one person, based on shared emails and phone numbers."""
    return buyers.find_linked_accounts(Shop(spark, data_dir).users().current())


def order_cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: datetime = NEW_YEAR,
) -> DataFrame:
    """Train a cancellation model on the orders placed before ``test_from``, and score all new pending orders.

    Writes the labelled orders, the model and its test set metrics to ``target``.
    """
    folder = resolve_work_folder(spark, target)
    model_path = f"{folder}/model-{len(files.names_in(spark, folder, 'model-*')) + 1}"
    orders = cancellation.labelled_orders(
        Shop(spark, data_dir).table("order_changes"), test_from
    )
    orders = write_versioned_batch(orders, f"{folder}/examples")
    cancellation.train_model(orders.filter("split = 'train'"), model_path)
    scores = cancellation.score(orders, model_path).select(
        "order_id", "split", "cancelled", "risk"
    )
    test_metrics = write_versioned_batch(
        cancellation.evaluate_predictions(scores.filter("split = 'test'")),
        f"{folder}/quality",
    )
    logger.info("Quality of %s on the test split: %s", model_path, test_metrics.first())
    return scores


def buyer_segments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Assign buyers to five RFM segments. Saves the model to ``target`` for scoring other buyers later."""
    folder = resolve_work_folder(spark, target)
    orders = Shop(spark, data_dir).orders().current(is_valid_order())
    rfm_features = write_versioned_batch(
        segments.compute_buyer_rfm(orders, as_of), f"{folder}/activity"
    )
    return segments.assign(
        rfm_features,
        write_versioned_batch(segments.fit(rfm_features), f"{folder}/model"),
    )


def daily_orders_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: date = LAST_FULL_WEEK,
    half_life_days: float = forecast.HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast orders per category for the week from ``start``. Writes the forecast and error metrics to ``target``."""
    folder = resolve_work_folder(spark, target)
    orders = Shop(spark, data_dir).orders().current(is_valid_order())
    predictions = write_versioned_batch(
        forecast.backtest(coded_orders(orders), start, half_life_days),
        f"{folder}/forecast",
    )
    error_metrics = write_versioned_batch(
        forecast.summarize_errors(predictions), f"{folder}/errors"
    )
    logger.info("Errors of the forecast from %s: %s", start, error_metrics.collect())
    return predictions
