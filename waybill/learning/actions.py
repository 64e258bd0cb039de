"""Predict a message's action from its other top-level keys."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
)

from waybill.functions import outline
from waybill.operators.enrich import Enrichment, with_enriched_message
from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage

_RULES_SCHEMA = (
    "level int, feature string, action string, confidence double, support long"
)

# Rule levels, from least to most specific.
_ANY_MESSAGE, _ONE_KEY, _WHOLE_SHAPE = range(3)


def shape() -> Column:
    """Return the model input: sorted top-level keys, excluding ``action``, joined by newlines."""
    return array_join(sort_array(array_remove(outline.quoted_keys(), '"action"')), "\n")


@dataclass(frozen=True)
class ActionModel:
    """A decision list classifier over a message's set of keys (its shape).

    A shape seen in training gets its most frequent action. Unseen shapes use the single-key rule
    with the highest confidence, falling back to the most frequent action overall. Training only
    aggregates counts, so it takes one pass and is deterministic.
    """

    rules: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "ActionModel":
        """Fit the model on rows with a ``shape`` and a non-null ``action``."""
        counts = (
            _with_features(examples.groupBy("shape", "action").count())
            .groupBy("level", "feature", "action")
            .agg(F.sum("count").alias("hits"))
        )
        rules = counts.groupBy("level", "feature").agg(
            min_by("action", struct(-col("hits"), "action")).alias("action"),
            # Smooth with a pseudocount of 2 so a key seen only once doesn't get full confidence.
            (F.max("hits") / (F.sum("hits") + 2)).alias("confidence"),
            F.sum("hits").alias("support"),
        )
        return cls(rules)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ActionModel":
        """Load a saved model from ``path``."""
        return cls(spark.read.schema(_RULES_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        """Write the rules as a Parquet table."""
        self.rules.write.parquet(path)

    def predict(self, messages: DataFrame) -> DataFrame:
        """Add ``predicted_action`` to rows with a ``shape``. Scans the input more than once."""
        rules = Lookup(self.rules, "level", "feature")
        matched_rules = rules.attach(
            _with_features(messages.select("shape").distinct()), "inner"
        )
        best_action = max_by(
            "action", struct("level", "confidence", "support", "feature")
        )
        predictions = matched_rules.groupBy("shape").agg(
            best_action.alias("predicted_action")
        )
        return Lookup(predictions, "shape").attach(messages, rereadable=True)

    def enrich(self, objects: DataFrame, settings: Enrichment) -> DataFrame:
        """Enrich parsed objects, adding the key ``predicted_action`` to each message."""
        enricher = {**settings.enricher, "predicted_action": col("predicted_action")}
        features = stage(objects.withColumn("shape", shape()), "action-features")
        predictions = self.predict(features).drop("shape")
        return with_enriched_message(predictions, replace(settings, enricher=enricher))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of predictions that have an ``action`` label."""
    n_correct = count_if(col("action") == col("predicted_action"))
    n_labelled = count("action")
    return predictions.agg(
        n_labelled.alias("labelled"),
        try_divide(n_correct, n_labelled).alias("accuracy"),
    )


def _with_features(shapes: DataFrame) -> DataFrame:
    """Explode each shape into one row per candidate rule, keyed by ``level`` and ``feature``."""

    def make_feature(level: int, value: Column) -> Column:
        return struct(lit(level).alias("level"), value.alias("feature"))

    key_features = transform(
        split("shape", "\n"), lambda key: make_feature(_ONE_KEY, key)
    )
    message_features = array(
        make_feature(_ANY_MESSAGE, lit("")), make_feature(_WHOLE_SHAPE, col("shape"))
    )
    return shapes.select("*", inline(concat(key_features, message_features)))
