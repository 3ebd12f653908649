"""Predict the cancellation risk of a new pending order from features available when it is placed."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.functions import rules, times
from orderstrata.operators.changelog import first_inserts
from orderstrata.operators.unions import union_all

# Features as SQL expressions over an order row. Nulls are imputed as 0.
FEATURES = (
    "ln(1 + greatest(total_amount, 0))",
    "total_amount <= 0",
    "ln(1 + greatest(double(quantity), 0))",
    "hour(order_time) < 6",
    "weekday(order_time) >= 5",
    "order_time IS NULL",
    *[f"product_category = '{category}'" for category in rules.category_name.codes],
)
REGULARISATION = 1e-3


def labelled_orders(changes: DataFrame, test_start: datetime) -> DataFrame:
    """Return the first insert of each order placed as pending, labelled with whether it was later ``cancelled``.

    The train/test ``split`` is chronological, so that all test orders come after the training orders.
    """
    cancellations = (
        changes.filter("order_status = 'CANCELLED'")
        .groupBy("order_id")
        .agg(F.max("seq").alias("last_cancelled"))
    )
    return (
        first_inserts(changes, ["order_id"])
        .filter("order_status = 'PENDING'")
        .join(cancellations, "order_id", "left")
        .select(
            "order_id",
            F.when(F.col("change_time") < times.timestamp(test_start), "train")
            .otherwise("test")
            .alias("split"),
            F.expr("coalesce(last_cancelled > seq, false) AS cancelled"),
            "product_category",
            "quantity",
            "total_amount",
            "order_time",
        )
    )


def _with_features(orders: DataFrame) -> DataFrame:
    features_sql = ", ".join(f"coalesce(double({feature}), 0)" for feature in FEATURES)
    return orders.withColumn(
        "features", array_to_vector(F.expr(f"array({features_sql})"))
    )


def train_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression and save it to ``path``, which must not already exist.

    One pseudo-observation of weight 0.5 per class keeps the fit finite when the data is empty or has only one class.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS cancelled", "0.5D AS weight"
    )
    weighted = union_all(examples.withColumn("weight", F.lit(1.0)), prior)
    training_data = _with_features(weighted).withColumn(
        "label", F.col("cancelled").cast("double")
    )
    LogisticRegression(weightCol="weight", regParam=REGULARISATION, tol=1e-5).fit(
        training_data
    ).save(path)


def score(orders: DataFrame, path: str) -> DataFrame:
    """Add a ``risk`` column with the cancellation probability predicted by the model saved at ``path``."""
    predictions = LogisticRegressionModel.load(path).transform(_with_features(orders))
    return predictions.select(
        *orders.columns, vector_to_array("probability")[1].alias("risk")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of calibration and ranking metrics for labelled predictions, including Brier score and ROC AUC."""
    labelled = predictions.selectExpr("risk", "double(cancelled) AS label")
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk", numBins=0
    ).evaluate(labelled)
    return labelled.selectExpr(
        "count(*) AS orders",
        "avg(label) AS cancellation_rate",
        "avg(risk) AS mean_risk",
        "avg(pow(risk - label, 2)) AS brier_score",
        f"IF(min(label) < max(label), double('{roc_auc}'), NULL) AS area_under_roc",
    )
