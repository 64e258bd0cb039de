"""A multiple-instance quality classifier that learns passage weights from document labels.

Passages are encoded and pooled with learned attention, so a low-quality passage isn't averaged
out in a long text. Scoring takes a single pass over the texts and requires no shuffle.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from waybill.llm.arrays import to_binary_array, to_list_array, byte_view
from waybill.llm.attention import NetworkWeights, fit, forward
from waybill.llm.labels import build_quality_lookup
from waybill.llm.passages import N_FEATURES, Bags, extract_passage_features
from waybill.llm.texts import make_text_udf
from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage
from waybill.sources import filesystem

_PASSAGE_BYTES = 4 * N_FEATURES
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "attention": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class QualityClassifier:
    """A trained attention network whose size is independent of the training data."""

    network: NetworkWeights

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 5_000,
        max_passages: int = 100_000,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train a classifier to predict ``labels.quality`` on a bounded, deterministic sample.

        Up to ``max_documents`` whole documents are added in random order, skipping any that would
        exceed ``max_passages`` (about 0.5 KB per passage). Null labels, conflicting labels and
        documents with a null id are excluded, and documents are deduplicated by id. With no
        training data, every text scores 0.5.
        """
        bags, targets = _sample_training_data(
            documents, build_quality_lookup(labels), max_documents, max_passages, seed
        )
        return cls(fit(bags, targets, seed))

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score`` (0 to 1) and per-passage ``attention`` weights."""
        network = self.network

        def predict_batch(texts: pa.Array) -> pa.Array:
            bags = extract_passage_features(texts)
            result = forward(network, bags)
            attention = to_list_array(bags.offsets, result.attention.astype(np.float32))
            return pa.StructArray.from_arrays(
                [result.scores, attention], _PREDICTION_TYPE.names
            )

        return make_text_udf(predict_batch, _PREDICTION_TYPE)(text)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``attention`` for each input row.

        Scores depend only on the text, which is never truncated, so duplicate rows get the same
        score, null ids are allowed and other columns are ignored. A null or empty text is treated
        as one empty passage. Identical passages get equal attention. Empty input returns no rows.
        """
        predictions = documents.select(
            "doc_id", self.assess("text").alias("assessment")
        )
        return predictions.select("doc_id", "assessment.*")

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return documents.where(self.assess("text").score >= threshold)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the weights to ``folder``, which must not already contain weights."""
        weights = {
            name: values.tolist() for name, values in self.network._asdict().items()
        }
        filesystem.publish_text(spark, folder, "weights.json", json.dumps(weights))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityClassifier":
        """Load a classifier written by ``save``."""
        weights_json = filesystem.read_text(spark, f"{folder}/weights.json")
        if weights_json is None:
            raise FileNotFoundError(f"No classifier is stored in {folder}")
        return cls(
            NetworkWeights(
                **{
                    name: np.array(values)
                    for name, values in json.loads(weights_json).items()
                }
            )
        )


def _pack_passage_features(texts: pa.Array) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    return to_binary_array(offsets * _PASSAGE_BYTES, features.ravel().view(np.uint8))


def _sample_training_data(
    documents: DataFrame,
    label_lookup: Lookup,
    max_documents: int,
    max_passages: int,
    seed: int,
) -> tuple[Bags, np.ndarray]:
    """Sample documents by id and size, and collect only the selected features to the driver."""
    sort_keys = xxhash64(lit(seed), "doc_id"), "doc_id"
    labeled_ids = label_lookup.attach(
        documents.select("doc_id"), "inner", rereadable=True
    ).distinct()
    sample_lookup = Lookup(
        labeled_ids.orderBy(*sort_keys).limit(max_documents), "doc_id"
    )
    texts = sample_lookup.attach(
        documents.select("doc_id", "text"), "inner", rereadable=True
    )
    passages = make_text_udf(_pack_passage_features, pa.binary())("text").alias(
        "passages"
    )
    features = texts.select("doc_id", "good", passages).groupBy("doc_id", "good")
    features = stage(features.agg(F.max("passages").alias("passages")), "passages")

    remaining_bytes = max_passages * _PASSAGE_BYTES
    skipped_ids = []
    sizes = features.select(*sort_keys, octet_length("passages")).collect()
    for _, doc_id, size in sorted(sizes):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            skipped_ids.append(doc_id)
    sample = (
        features.where(~col("doc_id").isin(skipped_ids)).toArrow().sort_by("doc_id")
    )
    data, offsets = byte_view(sample["passages"].combine_chunks())
    bags = Bags(
        data.view(np.float32).reshape(-1, N_FEATURES), offsets // _PASSAGE_BYTES
    )
    return bags, sample["good"].to_numpy().astype(np.float64)
