"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenise.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. The
last stage returns token ids; the others return rows of the documents table. See each stage's
docstring for how it handles null, empty and very long texts, null ids, duplicate rows, extra
columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from waybill.llm.decontamination import drop_contaminated
from waybill.llm.jaccard import JaccardJoin
from waybill.llm.jobs import load_vocabulary
from waybill.llm.piece_sampling import sample_segmentations
from waybill.llm.quality_classifier import QualityClassifier
from waybill.llm.secrets import redact_secrets
from waybill.llm.tables import read
from waybill.llm.texts import limit_arrow_batch_size
from waybill.plans.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop rows scoring below 0.5.

    Each row is scored independently on its full text, with null treated as empty. All columns
    are preserved. If no document has a label, no rows are dropped.
    """
    limit_arrow_batch_size(spark)
    return QualityClassifier.train(docs, read(spark, sf_dir, "labels")).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Rows that
    share an id are reduced to one, with all columns preserved. Rows with no words or a null id
    are excluded from clustering and always kept.
    """
    limit_arrow_batch_size(spark)
    return JaccardJoin(docs).deduplicated()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item.

    Each row is checked independently on its full text. All columns are preserved, and rows with
    null or empty text are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``, preserving all rows, columns and nulls."""
    return redact_secrets(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample up to three distinct tokenisations per row.

    Null or empty text produces a single sample with no token ids.
    """
    limit_arrow_batch_size(spark)
    return sample_segmentations(docs, load_vocabulary())


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("redact", redact),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared workspace."""
    docs = read(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
