"""Jobs that run each operator on a directory of corpus tables, as ``job(spark, tables_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    lit,
    printf,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from waybill.llm.decontamination import find_contamination
from waybill.llm.jaccard import JaccardJoin, SimilarityConfig
from waybill.llm.labels import held_out
from waybill.llm.language_id import LanguageModel
from waybill.llm.licenses import scan_licenses
from waybill.llm.piece_lattice import Vocabulary
from waybill.llm.piece_sampling import sample_segmentations
from waybill.llm.quality_classifier import QualityClassifier
from waybill.llm.quality_rules import apply_quality_rules
from waybill.llm.secrets import scan_secrets
from waybill.llm.sharding import SlotMapStore, assign_shards
from waybill.llm.tables import read
from waybill.plans.workspace import new_folder

PIECE_MODEL = "piece_bpe_32k.model"


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece model from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def risk_controlled_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply quality rules calibrated to reject at most 5% of good documents per language."""
    documents = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels")
    return apply_quality_rules(documents, labels, stratum="lang").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        _join_sorted_distinct("failed_rules").alias("failed_rules"),
    )


def sampled_segmentations(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three tokenizations of each document, for training with subword regularization."""
    documents = read(spark, tables_dir, "documents")
    return sample_segmentations(documents, load_vocabulary(tokenizer_dir))


def virtual_slot_shards(
    spark: SparkSession, tables_dir: str, shards: int = 16
) -> DataFrame:
    """Assign documents to shards of nearly equal size in bytes.

    ``slot`` is the position within the shard, and ``law`` is the balancing metric. ``grown_shard``
    is null because a document's assignment after adding a shard depends on all document sizes.
    """
    store = SlotMapStore(new_folder(spark, "slot-maps"))
    return assign_shards(read(spark, tables_dir, "documents"), store, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def license_containment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the license mentions and notices in each document.

    The base columns cover literal name matches. ``labels`` also includes template matches, and
    ``score`` is the highest template containment, or 0 if none matched.
    """
    return scan_licenses(read(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _join_sorted_distinct("mentions.label").alias("base_labels"),
        _join_sorted_distinct(concat("mentions.label", "matches.label")).alias(
            "labels"
        ),
        zeroifnull(array_max("matches.containment")).alias("score"),
    )


def attention_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a quality classifier without the held-out third's labels and score all documents."""
    documents = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels")
    classifier = QualityClassifier.train(documents, labels.where(~held_out()))
    return classifier.score(documents).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents containing exact or edited copies of benchmark items, with match positions."""
    documents = read(spark, tables_dir, "documents")
    return find_contamination(documents, read(spark, tables_dir, "benchmark"))


def linked_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the positions of credentials in each document without exposing their values.

    The counts and ``base_sha256`` cover strong spans, which are reported unconditionally. These
    cover the full match, so an assignment starts at its variable name. ``spans`` lists both
    strong and linked spans as ``kind:start:end``.
    """

    def normalize_span(span: Column, position: Column) -> Column:
        start = when(span.strong, span.match_start).otherwise(span.start)
        sort_keys = (
            start.alias("start"),
            (~span.strong).alias("weak"),
            position.alias("position"),
        )
        return struct(*sort_keys, span.kind.alias("kind"), span.end.alias("end"))

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    findings = scan_secrets(read(spark, tables_dir, "documents"))
    return findings.withColumn(
        "spans", sort_array(transform("spans", normalize_span))
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: ~span.weak)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def jaccard_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    documents = read(spark, tables_dir, "documents")
    return JaccardJoin(
        documents, SimilarityConfig(width=4, threshold=0.85)
    ).components()


def language_mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained without the held-out third."""
    documents = read(spark, tables_dir, "documents")
    model = LanguageModel.train(documents.where(~held_out()))
    shares = transform("languages", lambda x: printf(lit("%s:%.3f"), x.lang, x.share))
    return model.identify(documents).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        array_join(shares, ",").alias("mixture"),
    )


def _join_sorted_distinct(names: Column | str) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")
