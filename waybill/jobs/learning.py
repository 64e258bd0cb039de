"""Machine learning jobs that train on the source topics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from waybill.functions import clock, outline
from waybill.functions.outline import OUTLINE_COLUMN
from waybill.jobs.common import all_topics_config, source_log
from waybill.learning import actions
from waybill.learning.forecast import forecast_week
from waybill.learning.shapes import cluster_shapes
from waybill.operators.parse import parse_objects
from waybill.plans.workspace import new_folder, stage, store

log = logging.getLogger(__name__)


def learn_missing_action(
    spark: SparkSession, tables_dir: str, train_before: date = date(2025, 3, 13)
) -> DataFrame:
    """Train and evaluate a model that predicts a message's action from its keys.

    Trains on labelled messages received before ``train_before`` and predicts for all others.
    The model is saved, and its accuracy on the held-out labelled messages is logged and stored
    alongside it.
    """
    output_dir = new_folder(spark, "action-model")
    is_training = outline.has_string("action") & (
        col("received_at") < clock.start_of_utc_day(train_before)
    )
    messages = parse_objects(source_log(tables_dir).read(spark)).select(
        "record_id",
        outline.string("action").alias("action"),
        actions.shape().alias("shape"),
        is_training.alias("trains"),
    )
    messages = stage(messages, "action-features")

    actions.ActionModel.fit(messages.where("trains")).save(f"{output_dir}/model")
    model = actions.ActionModel.load(spark, f"{output_dir}/model")
    predictions = model.predict(messages.where(~col("trains")))
    metrics = store(actions.accuracy(predictions), f"{output_dir}/accuracy").first()
    log.info(
        "Model %s: accuracy %s on %d records",
        output_dir,
        metrics.accuracy,
        metrics.labelled,
    )
    actual_action = col("action").alias("actual_action")
    return predictions.select("record_id", actual_action, "predicted_action")


def enrich_missing_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the messages that lack an action, adding a ``predicted_action`` key.

    The model is trained on all labelled messages, saved, and reloaded for enrichment.
    """
    model_path = new_folder(spark, "action-model")
    is_labelled = outline.has_string("action")
    messages = parse_objects(source_log(tables_dir).read(spark)).select(
        "record_id",
        "topic",
        "received_at",
        outline.string("action").alias("action"),
        actions.shape().alias("shape"),
        when(~is_labelled, col(OUTLINE_COLUMN)).alias(OUTLINE_COLUMN),
    )
    messages = stage(messages, "action-features")
    actions.ActionModel.fit(messages.dropna(subset="action")).save(model_path)

    model = actions.ActionModel.load(spark, model_path)
    enriched = model.enrich(messages.where(col("action").isNull()), all_topics_config())
    return enriched.select(
        "record_id", "predicted_action", col("message").alias("enriched_text")
    )


def learn_traffic_forecast(
    spark: SparkSession, tables_dir: str, start_date: date = date(2025, 3, 10)
) -> DataFrame:
    """Forecast hourly record counts per topic for the week beginning on ``start_date``.

    The forecast helps with cluster sizing; a large ``residual`` indicates an outage or a spike.
    """
    return forecast_week(source_log(tables_dir).scan(spark), start_date)


def cluster_message_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group messages into at most eight clusters by key similarity.

    Each cluster's size and key frequencies are stored as a draft schema. Returns every
    object's ``cluster_no``.
    """
    clustering = cluster_shapes(parse_objects(source_log(tables_dir).read(spark)))
    clustering.profiles.write.parquet(new_folder(spark, "shape-profiles"))
    return clustering.members
