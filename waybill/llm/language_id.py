"""Identify the languages of a text and their proportions.

A text is modelled as a mixture: each short span of it is written in one language, and each
language is a distribution over hashed byte n-grams. Expectation-maximization (EM) estimates the
proportions, and a language stays in the mixture only if it raises the likelihood by more than a
penalty (based on Lui et al., "Automatic Detection and Language Identification of Multilingual
Documents", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit

from waybill.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from waybill.llm.texts import (
    ALPHABETIC,
    CHUNK_BYTES,
    SPACE,
    iter_chunks,
    normalize_texts,
    to_valid_utf8,
    make_text_udf,
)

UNDETERMINED = "und"
# The model takes 256 KiB per language and is sent to every task.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_NGRAM_BYTES = 4
_SPAN_NGRAMS = 32
_SMOOTHING = 0.01
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4

_MIXTURE_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each n-gram bucket (rows) in each of the ``languages`` (columns)."""

    languages: tuple[str, ...]
    log_probs: np.ndarray

    @classmethod
    def train(cls, documents: DataFrame) -> "LanguageModel":
        """Train on the n-gram counts of each full ``text`` that has a ``lang`` and a letter.

        Counts are pre-aggregated per partition, so shuffle size doesn't grow with a language's
        share of the corpus. Duplicate rows are counted each time.
        """
        labelled = documents.where(col("lang").isNotNull())
        lang_rows = (
            labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"A model can hold at most {MAX_LANGUAGES} languages")
        languages = sorted(name for (name,) in lang_rows)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _count_ngrams(batches, languages)

        totals = (
            labelled.select("lang", to_valid_utf8("text").alias("text"))
            .mapInArrow(count_partition, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((len(languages), 2**_BUCKET_BITS))
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        observed_ids = np.flatnonzero(counts.any(axis=1))
        probs = counts[observed_ids] / counts[observed_ids].sum(axis=1, keepdims=True)
        # Use the same smoothing floor for all languages so unseen n-grams don't favour the rarest.
        log_probs = np.log((1 - _SMOOTHING) * probs + _SMOOTHING / 2**_BUCKET_BITS)
        by_bucket = np.ascontiguousarray(log_probs.T, np.float32)
        return cls(tuple(languages[lang_id] for lang_id in observed_ids), by_bucket)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table with one row per language."""
        offsets = lengths_to_offsets([2**_BUCKET_BITS] * len(self.languages))
        columns = pa.array(self.languages, pa.string()), to_list_array(
            offsets, self.log_probs.T.ravel()
        )
        spark.createDataFrame(
            pa.table([*columns], ["lang", "log_probs"])
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("lang")
        by_language = (
            pc.list_flatten(table["log_probs"]).to_numpy().reshape(-1, 2**_BUCKET_BITS)
        )
        return cls(
            tuple(table["lang"].to_pylist()), np.ascontiguousarray(by_language.T)
        )

    def mixture(self, text: Column | str, penalty: float = 5.0) -> Column:
        """Return the text's languages as ``lang`` and ``share`` structs, by descending share.

        Each additional language must improve the log-likelihood by ``penalty`` nats plus half
        the log of the span count, as in the Bayesian information criterion.
        """
        # Inference uses four bytes per input byte per language.
        chunk_bytes = 4 * CHUNK_BYTES // max(len(self.languages), 4)
        return make_text_udf(
            lambda texts: self._infer(texts, penalty), _MIXTURE_TYPE, chunk_bytes
        )(text)

    def identify(self, documents: DataFrame, penalty: float = 5.0) -> DataFrame:
        """Return ``doc_id``, the top language ``lang_pred``, its share ``score`` and ``languages``.

        Each input row produces one output row that depends only on its full, untruncated text.
        Duplicate rows get the same result, null ids are allowed, and other columns are ignored.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the
        model has no languages. Ties are broken alphabetically. Empty input produces no rows.
        """
        mixtures = documents.select(
            "doc_id", self.mixture("text", penalty).alias("languages")
        )
        top_language = get("languages", 0)
        return mixtures.select(
            "doc_id",
            coalesce(top_language.lang, lit(UNDETERMINED)).alias("lang_pred"),
            coalesce(top_language.share, lit(0.0)).alias("score"),
            "languages",
        )

    def _infer(self, texts: pa.Array, penalty: float) -> pa.Array:
        shares = np.zeros((len(texts), len(self.languages)))
        valid_rows = np.flatnonzero(_has_letter(texts))
        if self.languages and len(valid_rows):
            shares[valid_rows] = select_mixtures(
                *self._spans(texts.take(valid_rows)), penalty
            )
        ranked = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, ranked, axis=1)
        present = shares > 0
        names = pa.array(self.languages, pa.string()).take(ranked[present])
        entries = pa.StructArray.from_arrays(
            [names, shares[present]], ["lang", "share"]
        )
        return to_list_array(lengths_to_offsets(present.sum(axis=1)), entries)

    def _spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's language likelihoods relative to its maximum, and per-text offsets."""
        buckets, offsets = _ngram_buckets(texts)
        n_spans = -(-np.diff(offsets) // _SPAN_NGRAMS)
        starts = np.repeat(offsets[:-1], n_spans) + _SPAN_NGRAMS * concat_ranges(
            0, n_spans
        )
        # Divide by the n-gram length, since overlapping n-grams count each byte that many times.
        log_liks = (
            np.add.reduceat(self.log_probs.take(buckets, axis=0), starts) / _NGRAM_BYTES
        )
        log_ratios = log_liks - log_liks.max(axis=1, keepdims=True)
        return np.exp(log_ratios, dtype=np.float64), lengths_to_offsets(n_spans)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}")


def _ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram ending at each byte of the lowercased words; return buckets and offsets."""
    data, offsets = normalize_texts(pc.utf8_lower(texts), ALPHABETIC)
    is_space = data == SPACE
    redundant = is_space & np.append(True, is_space[:-1])
    data = data[~redundant]
    offsets = offsets - np.searchsorted(np.flatnonzero(redundant), offsets)
    ngrams = data.astype(np.uint32)
    for lag in range(1, _NGRAM_BYTES):
        lagged = np.roll(data, lag)
        lagged[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))] = SPACE
        ngrams = ngrams << 8 | lagged
    return ngrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS), offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> pa.RecordBatch:
    counts = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            rows = batch[chunk].filter(_has_letter(batch["text"][chunk]))
            buckets, offsets = _ngram_buckets(rows["text"])
            lang_ids = (
                pc.index_in(rows["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            np.add.at(
                counts,
                np.repeat(lang_ids << _BUCKET_BITS, np.diff(offsets)) + buckets,
                1,
            )
    cells = np.flatnonzero(counts)
    return pa.record_batch({"cell": cells, "n": counts[cells]})


def select_mixtures(
    likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's shares for the language subset with the highest penalized likelihood.

    Candidate subsets are the top-k languages of the full mixture. Its log-likelihood is an upper
    bound for any subset, so the search stops once that bound can't offset another language's cost.
    """
    n_spans = np.diff(offsets)
    n_languages = likelihoods.shape[1]
    rows = np.arange(len(n_spans))
    all_languages = np.ones((len(rows), n_languages), bool)
    full_shares, upper_bounds = fit_mixtures(likelihoods, offsets, rows, all_languages)
    ranks = np.argsort(np.argsort(-full_shares, axis=1, kind="stable"), axis=1)
    language_penalty = penalty + np.log(n_spans) / 2

    best_shares = np.zeros_like(full_shares)
    best_scores = np.full(len(rows), -np.inf)
    for k in range(1, n_languages + 1):
        rows = rows[(upper_bounds - k * language_penalty > best_scores)[rows]]
        if not len(rows):
            break
        shares, log_liks = fit_mixtures(likelihoods, offsets, rows, ranks[rows] < k)
        scores = log_liks - k * language_penalty[rows]
        better = scores > best_scores[rows]
        best_shares[rows[better]], best_scores[rows[better]] = (
            shares[better],
            scores[better],
        )
    return best_shares


def fit_mixtures(
    likelihoods: np.ndarray,
    offsets: np.ndarray,
    text_indices: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the given texts' ``allowed`` languages and return shares and log-likelihoods."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    log_liks = np.zeros(len(text_indices))
    active = np.arange(len(text_indices))
    for _ in range(_MAX_ITERATIONS):
        n_spans = np.diff(offsets)[text_indices[active]]
        starts = lengths_to_offsets(n_spans)[:-1]
        joint = likelihoods.take(
            concat_ranges(offsets[text_indices[active]], n_spans), axis=0
        )
        joint *= np.repeat(shares[active], n_spans, axis=0)
        marginal = joint.sum(axis=1)
        log_liks[active] = np.add.reduceat(np.log(marginal), starts)
        updated = np.add.reduceat(joint / marginal[:, None], starts) / n_spans[:, None]
        delta = np.abs(updated - shares[active]).max(axis=1)
        shares[active] = updated
        active = active[delta > _TOLERANCE]
        if not len(active):
            break
    return shares, log_liks
