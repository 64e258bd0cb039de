"""Detect and redact credentials, including those identifiable only from nearby matches.

A credential often has several parts: an identifier, a secret and an endpoint. Strong matches are
distinctive enough to be reported on their own. Weak matches, such as a user name, a short password
or a URL, are reported only with a complementary part: one anywhere in the same config section, or,
in prose, one that an interval join finds nearby in the same paragraph.

A section starts with a ``[name]`` line, the ``---`` of a YAML document, or the first of several
key-value lines. It ends at the next ``[name]`` or ``---``, or at a paragraph of prose.

This module uses only built-in DataFrame functions. Offsets are zero-based and count code points,
and end offsets are exclusive.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from waybill.llm.expressions import let, running_totals
from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage

# Maximum number of characters between two parts of the same credential in prose.
MAX_LINK_DISTANCE = 200


class Detector(NamedTuple):
    """A regex for a credential part. Its only group captures the part and must end the match.

    Attributes:
        role: The part's role in a credential; None if it cannot corroborate other parts.
        strong: Whether the part is reported even without a complementary part.
        min_length: Shorter parts are dropped after matching, so they still consume their text.
    """

    name: str
    role: str | None
    pattern: str
    strong: bool = False
    min_length: int = 1


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_KEY_CHAR = r"[A-Za-z0-9+/_-]"
_MIXED_KEY_LOOKAHEAD = rf"(?={_KEY_CHAR}{{32}})(?={_KEY_CHAR}*?[0-9])(?={_KEY_CHAR}*?[A-Z])(?={_KEY_CHAR}*?[a-z])"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{2,5})?"
_ACCOUNT = r"user(?:_?name|_?id)?|uid|login|(?:client|account|app|key)_?s?id"
_ADDRESS = r"host(?:name)?|server|endpoint"

_REST_OF_LINE = r"[^\n]*+"
_HEADER = rf"[\t ]*+(?:\[++[^\[\]\n]++\]++|---)[\t\r ]*+(?:[#;]{_REST_OF_LINE})?+(?=\n)"
_SETTING = r"""[\t ]*+(?:(?:-|export)\x20++)?["']?[\w.-]++["']?[\t ]*+(?:=|:(?!//))"""
# After blank lines, a section continues only with a setting, comment, list or indented line.
_BLANK_LINES = rf"(?:[\t\r ]*+\n)++(?={_SETTING}|[\t #;-])"
_NEXT_LINE = rf"\n(?:{_BLANK_LINES})?(?!{_HEADER})(?=[\t\r ]*+\S)"
_SEVERAL_SETTINGS = rf"{_SETTING}{_REST_OF_LINE}(?:{_NEXT_LINE}(?!{_SETTING}){_REST_OF_LINE})*+(?={_NEXT_LINE})"
_SECTION = rf"(?:{_HEADER}|{_SEVERAL_SETTINGS})(?:{_NEXT_LINE}{_REST_OF_LINE})*+"

# This order breaks ties between parts with the same start offset.
DETECTORS = (
    Detector("section", None, rf"(?<![^\n\ufeff])({_SECTION})"),
    Detector(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        min_length=12,
    ),
    Detector("access", "identifier", r"(AKIA[A-Z0-9]{14,})", strong=True),
    # No role: most long hex strings are digests, which often appear next to user names and URLs.
    Detector("hex", None, r"([0-9a-f]{16,})", strong=True),
    Detector(
        "password",
        "secret",
        rf"""(?i)p(?:ass(?:word|wd|phrase)?|wd){_ASSIGNMENT}([^\s"',;]{{4,}})""",
    ),
    Detector("password", "secret", r"://[^\s/:@]*+:([^\s/@]++)(?=@)"),
    Detector(
        "key",
        "secret",
        rf"(?<![A-Za-z0-9+/_.-]){_MIXED_KEY_LOOKAHEAD}({_KEY_CHAR}++={{0,2}})",
    ),
    Detector(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:{_ACCOUNT}){_ASSIGNMENT}([\w.@+-]{{2,}})",
    ),
    Detector("account", "identifier", r"://([^\s/:@]++)(?=:[^\s/@]++@)"),
    Detector(
        "account", "identifier", r"(?<![\w.+:-])([\w.+-]++@[\w-]++\.[\w.-]*[A-Za-z])"
    ),
    Detector("endpoint", "endpoint", rf"://(?:[^\s/@]++@)?+({_HOST})"),
    Detector(
        "endpoint", "endpoint", rf"(?i)(?:{_ADDRESS}){_ASSIGNMENT}(?!\w++://)({_HOST})"
    ),
    Detector(
        "endpoint",
        "endpoint",
        r"(?<![\w.])((?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]{2,5})?)\b",
    ),
    Detector("scope", None, r"(\n)(?=[\t\r ]*+(?:\[[\w .-]++\]|---)?[\t\r ]*+\n)"),
)

_MATCHES_TYPE = "array<struct<start: int, kind_no: int, end: int, match_start: int>>"


def scan_secrets(
    documents: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return the ``doc_id`` and detected credential ``spans`` for each input row.

    A span has ``kind``, ``start``, ``end`` and ``strong``, which is false if it is reported only
    because of a complementary part. ``match_start`` is the start of the full regex match, which
    for an assignment includes the name. Spans are sorted by start and may overlap, but a weak span
    is dropped if another has identical offsets. Null or empty text has no spans. Duplicate rows
    and rows with a null id are each scanned using their own text, with no length limit.
    Other columns are ignored, and empty input returns no rows.
    """
    candidates = _scan_candidates(documents)
    return _with_spans(candidates, max_distance).select("doc_id", "spans")


def redact_secrets(
    documents: DataFrame, mask: str = "[SECRET]", max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace each detected span, or group of overlapping spans, with ``mask``.

    All rows and columns are preserved. Null text and text without spans are unchanged. For
    redacted rows, ``n_chars`` is recomputed if the column exists.
    """
    candidates = _scan_candidates(documents).where(size("parts") > 0)
    detections = _with_spans(candidates, max_distance).where(size("spans") > 0)
    span_lookup = Lookup(detections.select("key", "spans").distinct(), "key")
    rows = documents.select(struct("*").alias("row"), _row_key())
    if span_lookup.fits_broadcast:
        rows = span_lookup.attach(rows)
    else:
        # Rescanning the texts is cheaper than shuffling the many rows that have no matches.
        is_candidate = coalesce("row.text", lit("")).rlike(_trigger_pattern())
        joined = span_lookup.attach(rows.where(is_candidate))
        rows = rows.where(~is_candidate).unionByName(joined, allowMissingColumns=True)

    def replace_text(text: Column) -> Column:
        row = col("row").withField("text", text)
        if "n_chars" not in documents.columns:
            return row
        return row.withField(
            "n_chars", F.length(text).cast(documents.schema["n_chars"].dataType)
        )

    redacted = let(_mask_spans(col("row.text"), col("spans"), mask), replace_text)
    result = when(col("spans").isNull(), col("row")).otherwise(redacted)
    return rows.select(inline(array(result)))


def _row_key() -> Column:
    """Build a join key shared by duplicate rows. The id keeps copied text from being a hot key."""
    return concat_ws(":", "doc_id", xxhash64("text")).alias("key")


def _detector_attribute(match: Column, attribute: str) -> Column:
    return lit([getattr(detector, attribute) for detector in DETECTORS])[match.kind_no]


def _is_trigger(detector: Detector) -> bool:
    """Return whether the detector is a trigger. Text with no trigger match has no spans."""
    return detector.strong or detector.role == "secret"


def _trigger_pattern() -> str:
    return "|".join(
        f"(?:{detector.pattern})" for detector in DETECTORS if _is_trigger(detector)
    )


def _scan_candidates(documents: DataFrame) -> DataFrame:
    """Extract the offsets of candidate ``parts`` in a single pass over the documents.

    Each part has a ``scope`` id and a ``section`` id. The section id is null in prose.
    """
    text = col("text")

    def run_detectors(is_trigger: bool) -> Column:
        return concat(
            *(
                _find_matches(text, detector)
                for detector in DETECTORS
                if _is_trigger(detector) == is_trigger
            )
        )

    def add_context_matches(trigger_matches: Column) -> Column:
        has_secret = exists(
            trigger_matches,
            lambda match: _detector_attribute(match, "role") == "secret",
        )
        return sort_array(
            when(has_secret, concat(trigger_matches, run_detectors(False))).otherwise(
                trigger_matches
            )
        )

    def assign_scopes(sorted_matches: Column) -> Column:
        def is_boundary(match):
            return _detector_attribute(match, "name") == "scope"

        scope_ids = running_totals(
            transform(sorted_matches, lambda match: is_boundary(match).cast("int"))
        )
        parts = zip_with(
            sorted_matches,
            scope_ids,
            lambda match, scope_id: match.withField("scope", scope_id),
        )
        return F.filter(parts, lambda part: ~is_boundary(part))

    def assign_sections(sorted_matches: Column) -> Column:
        def is_section(match):
            return _detector_attribute(match, "name") == "section"

        def add_section_ids(section_ends):
            def with_section_id(match, section_id):
                in_section = match.start < get(section_ends, section_id - 1)
                return match.withField("section", when(in_section, section_id))

            section_flags = transform(
                sorted_matches, lambda match: is_section(match).cast("int")
            )
            return zip_with(
                sorted_matches, running_totals(section_flags), with_section_id
            )

        parts = let(F.filter(sorted_matches, is_section).end, add_section_ids)
        return F.filter(parts, lambda part: ~is_section(part))

    parts = let(
        let(let(run_detectors(True), add_context_matches), assign_scopes),
        assign_sections,
    )
    return stage(documents.select("doc_id", _row_key(), parts.alias("parts")), "parts")


def _find_matches(text: Column, detector: Detector) -> Column:
    """Compute a detector's match offsets from the cumulative lengths of gaps and matches."""
    pattern = lit(detector.pattern)
    lengths = zip_with(
        regexp_extract_all(text, pattern, 0),
        regexp_extract_all(text, pattern, 1),
        lambda match, part: struct(
            F.length(match).alias("match"), F.length(part).alias("part")
        ),
    )

    def compute_offsets(match_lengths: Column) -> Column:
        gaps = split(text, detector.pattern)
        strides = zip_with(
            gaps, match_lengths, lambda gap, length: F.length(gap) + length.match
        )
        detector_index = lit(DETECTORS.index(detector))
        return zip_with(
            match_lengths,
            running_totals(strides),
            lambda length, end: struct(
                end - length.part, detector_index, end, end - length.match
            ),
        )

    matches = let(lengths, compute_offsets).cast(_MATCHES_TYPE)
    valid_matches = F.filter(
        matches, lambda match: match.end - match.start >= detector.min_length
    )
    return when(text.rlike(detector.pattern), valid_matches).otherwise(
        array().cast(_MATCHES_TYPE)
    )


def _with_spans(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Add ``spans``: all strong parts, plus the weak parts that have a complementary part."""
    linked_lookup = Lookup(_find_linked_parts(candidates, max_distance), "key")
    strong_parts = F.filter("parts", lambda part: _detector_attribute(part, "strong"))
    reported_parts = sort_array(concat(strong_parts, coalesce("linked", array())))

    def to_span(part: Column) -> Column:
        return struct(
            _detector_attribute(part, "name").alias("kind"),
            part.start.alias("start"),
            part.end.alias("end"),
            _detector_attribute(part, "strong").alias("strong"),
            part.match_start.alias("match_start"),
        )

    return linked_lookup.attach(candidates, rereadable=True).withColumn(
        "spans", transform(reported_parts, to_span)
    )


def _find_linked_parts(candidates: DataFrame, max_distance: int) -> DataFrame:
    """For each ``key``, find weak parts with a complementary part nearby or in the same section.

    Each section is aggregated into two rows, one for secrets and one for other parts. Their
    minimum end and maximum start show whether any of those parts does not overlap a weak part.

    The interval join bins offsets into bins about ``max_distance`` wide. A complementary part is
    exploded into every bin within range, and a weak part probes only the bins of its start and
    end. This makes it an equi-join, with the rows per join key bounded by the number of parts
    that fit in a few hundred characters.
    """
    if max_distance < 0:
        raise ValueError("reach must not be negative")
    part, other = col("part"), col("other")

    def to_bin(offset: Column) -> Column:
        return floor(offset / (max_distance + 1))

    def is_secret(match: Column) -> Column:
        return _detector_attribute(match, "role") == "secret"

    # Deduplicate parts with identical offsets, keeping the first detector's match.
    parts = (
        candidates.where(size("parts") > 1)
        .select("key", explode("parts").alias("part"))
        .where(_detector_attribute(part, "role").isNotNull())
        .groupBy("key", part.start, part.end)
        .agg(F.min(part).alias("part"))
    )
    weak_parts = parts.where(~_detector_attribute(part, "strong")).select("key", "part")
    section_bounds = (
        parts.where(part.section.isNotNull())
        .groupBy(
            col("key").alias("other_key"),
            part.section.alias("section"),
            is_secret(part).alias("secret"),
        )
        .agg(F.min(part.end).alias("first_end"), F.max(part.start).alias("last_start"))
    )
    section_condition = [
        col("key") == col("other_key"),
        part.section == col("section"),
        is_secret(part) != col("secret"),
        (col("first_end") <= part.start) | (col("last_start") >= part.end),
    ]
    binned_weak_parts = weak_parts.withColumn(
        "cell", explode(array(to_bin(part.start), to_bin(part.end)))
    )
    binned_other_parts = parts.select(
        col("key").alias("other_key"),
        part.alias("other"),
        explode(
            sequence(to_bin(part.start - max_distance), to_bin(part.end + max_distance))
        ).alias("reached"),
    )
    gap = greatest(other.start - part.end, part.start - other.end)
    proximity_condition = [
        col("key") == col("other_key"),
        col("cell") == col("reached"),
        part.scope == other.scope,
        is_secret(part) != is_secret(other),
        gap.between(0, max_distance),
    ]
    return (
        binned_weak_parts.join(binned_other_parts, proximity_condition, "semi")
        .drop("cell")
        .unionByName(weak_parts.join(section_bounds, section_condition, "semi"))
        .groupBy("key")
        .agg(collect_set(part).alias("linked"))
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Concatenate the text segments outside all spans, with ``mask`` as the separator.

    With starts and ends sorted separately, each segment runs from an end to the next start.
    Segments are read from a character array, since each substring call would rescan the text.
    """
    segment_starts = array_prepend(sort_array(spans.end), 0)
    segment_ends = array_append(spans.start, F.length(text))

    def extract_segments(characters: Column) -> Column:
        def extract_segment(start, end):
            base_offsets = array_repeat(start, end - start)
            segment_chars = transform(
                base_offsets, lambda base, i: characters[base + i]
            )
            return when(start <= end, array_join(segment_chars, ""))

        return zip_with(segment_starts, segment_ends, extract_segment)

    return array_join(let(split(text, ""), extract_segments), mask)
