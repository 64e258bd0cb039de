"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each candidate cutoff of each rule is evaluated on the labeled holdout of each stratum. It is
certified if an exact binomial test shows that the fraction of good documents it rejects is within
the rule's risk (Angelopoulos et al., "Learn then Test", 2021). A rule's cutoffs are nested, so
they form one fixed-sequence test; a Bonferroni correction is applied across rules and strata.

Implemented entirely with built-in DataFrame functions.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    factorial,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from waybill.llm.expressions import let
from waybill.llm.labels import build_quality_lookup
from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage, stage_with_metrics

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class Rule(NamedTuple):
    """Rejects a document when the ratio of signal ``count`` to signal ``per`` exceeds a cutoff.

    Attributes:
        cutoffs: Candidate values for the maximum allowed ratio, fixed before labels are seen.
        risk: The maximum fraction of a stratum's good documents that the rule may reject.
    """

    name: str
    count: str
    per: str
    cutoffs: Sequence[float]
    risk: float

    def ratio(self) -> Column:
        """Return the ratio that is compared against the cutoff."""
        return try_divide(self.count, self.per)


def geometric_cutoffs(
    min_cutoff: float, max_cutoff: float, steps: int = 16
) -> tuple[float, ...]:
    """Return geometrically spaced candidate cutoffs."""
    factor = (max_cutoff / min_cutoff) ** (1 / (steps - 1))
    return tuple(round(min_cutoff * factor**step, 4) for step in range(steps))


# Combined, these rules may reject up to 5% of a stratum's good documents.
RULES = (
    Rule("symbols", "n_symbols", "n_words", geometric_cutoffs(0.02, 2.0), 0.03),
    Rule(
        "duplicate_lines", "n_dup_lines", "n_lines", geometric_cutoffs(0.1, 0.9), 0.01
    ),
    Rule("repeats", "n_repeat_words", "n_words", geometric_cutoffs(0.05, 0.2), 0.005),
    Rule("long_words", "word_chars", "n_words", geometric_cutoffs(6.0, 20.0), 0.005),
)


def apply_quality_rules(
    documents: DataFrame,
    holdout: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute text signals, calibrate the rules on the ``holdout`` labels, and apply the cutoffs.

    Returns the columns of ``compute_text_signals`` plus ``failed_rules`` and ``kept``, with one
    row per input row, including duplicates and rows with a null id. Other columns are ignored,
    and empty input returns no rows. Texts are never truncated, and a null or empty text fails the
    base check. A ratio equal to its cutoff passes. Null is treated as its own stratum. Null and
    conflicting labels are excluded. If a stratum has no labels, or too few to certify a cutoff,
    only the base check applies.
    """
    signals = stage(compute_text_signals(documents, stratum), "signals")
    return apply_cutoffs(signals, calibrate(signals, holdout, rules, confidence), rules)


def compute_text_signals(documents: DataFrame, stratum: str) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the counts used by the rules, and ``base_failed``.

    ``n_lines`` and ``n_dup_lines`` count only non-blank lines. ``n_repeat_words`` counts the
    words covered by any 5-gram that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    tokenized = documents.select(
        "doc_id",
        col(stratum).alias("stratum"),
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _repeated_words),
    }
    signals = tokenized.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _repeated_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams, skipping the sort if all hashes are distinct."""
    n_ngrams = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))

    def map_ngrams(func):
        return transform(
            F.slice(words, 1, n_ngrams),
            lambda word, i: func(
                i, word, *(words[i + k] for k in range(1, REPEAT_WINDOW))
            ),
        )

    def find_duplicate_starts(sorted_ngrams):
        def is_duplicate(ngram, i):
            return ngram.text.isin(
                get(sorted_ngrams, i - 1).text, get(sorted_ngrams, i + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts):
        def non_overlapping_length(start, i):
            return least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, non_overlapping_length), lit(0), lambda acc, x: acc + x
        )

    ngram_hashes = map_ngrams(lambda _, *ngram: xxhash64(*ngram))
    ngrams = map_ngrams(
        lambda i, *ngram: struct(concat_ws(" ", *ngram).alias("text"), i.alias("start"))
    )
    return when(size(array_distinct(ngram_hashes)) == n_ngrams, 0).otherwise(
        let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


def calibrate(
    signals: DataFrame,
    holdout: DataFrame,
    rules: Sequence[Rule] = RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Select at most one ``cutoff`` per ``stratum`` and ``rule``, along with its test statistics.

    If the holdout is a random sample, then with probability ``confidence`` every rule in every
    stratum rejects at most a ``risk`` fraction of the good documents that pass the base check.
    This holds for all certified cutoffs simultaneously, so the one with the fewest errors is
    selected, with ties going to the most lenient. A rule that doesn't reduce errors gets no cutoff.
    """
    base_passed = signals.where(~col("base_failed"))
    labeled = (
        build_quality_lookup(holdout)
        .attach(base_passed, "inner", rereadable=True)
        .distinct()
    )
    candidates = [
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.risk).alias("risk"),
            rule.ratio().alias("ratio"),
            lit(sorted(set(map(float, rule.cutoffs)))).alias("cutoffs"),
        )
        for rule in rules
    ]
    is_good = col("good")
    is_rejected = col("ratio") > col("cutoff")
    trials = (
        labeled.select("stratum", "good", inline(array(*candidates)))
        .select("*", posexplode("cutoffs").alias("step", "cutoff"))
        .groupBy("stratum", "rule", "risk", "step", "cutoff")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & is_rejected).alias("bad_rejected"),
        )
    )
    trials, metrics = stage_with_metrics(
        trials, "trials", sequences=count_if(col("step") == 0)
    )
    significance_level = (1 - confidence) / max(metrics["sequences"], 1)
    gain = col("bad_rejected") - col("good_rejected")
    cutoff_stats = struct(
        "cutoff", "risk", "n_good", "good_rejected", "bad_rejected", "p_value"
    )
    return (
        trials.withColumn(
            "p_value", binomial_cdf(trials.good_rejected, trials.n_good, trials.risk)
        )
        .where((col("p_value") <= significance_level) & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(max_by(cutoff_stats, struct(gain, "cutoff")).alias("best"))
        .select("stratum", "rule", "best.*")
    )


def binomial_cdf(successes: Column, trials: Column, probability: Column) -> Column:
    """Return the probability of at most ``successes`` by summing the binomial PMF.

    Only terms that are negligible at double precision are skipped, which keeps the sum short
    for any number of trials.
    """
    mean = trials * probability
    half_width = 12 * sqrt(mean) + 40
    upper = least(successes, (mean + half_width).cast("long"))
    lower = greatest((least(upper, mean) - half_width).cast("long"), lit(0))

    def pmf(k):
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return exp(
            log_coefficient + k * log(probability) + (trials - k) * log1p(-probability)
        )

    return aggregate(sequence(lower, upper), lit(0.0), lambda acc, k: acc + pmf(k))


def _log_factorial(n: Column) -> Column:
    """Return log(n!), using Stirling's series (accurate to 12 decimals) above Spark's limit of 20."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = x * log(x) - x + log(2 * math.pi * x) / 2 + series
    return when(n <= 20, log(factorial(n))).otherwise(stirling)


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to the signals, using the cutoffs for each row's stratum."""
    # Wrap the join key in a struct to make it null-safe: structs with null fields compare equal.
    join_key = struct("stratum").alias("key")
    cutoffs_by_stratum = cutoffs.groupBy(join_key).agg(
        map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
    )
    failures = (
        when(rule.ratio() > col("cutoffs")[rule.name], rule.name) for rule in rules
    )
    return (
        Lookup(cutoffs_by_stratum, "key")
        .attach(signals.select("*", join_key), rereadable=True)
        .select(*signals.columns, array_compact(array(*failures)).alias("failed_rules"))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )
