"""Add processing metadata to messages, and wrap invalid records in error envelopes."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    explode,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    struct,
    to_json,
    unix_millis,
    when,
)
from pyspark.sql.types import BooleanType, DataType, IntegralType, StringType

from waybill.functions import clock, codec, json_text, outline
from waybill.functions.outline import OUTLINE_COLUMN
from waybill.functions.reuse import reused
from waybill.operators.parse import (
    KIND,
    ORIGINAL,
    PARSED_COLUMNS,
    PARSE_RESULT,
    REASON,
    is_object,
    parse,
)

# The keys that enrichment sets, in output order.
METADATA_KEYS = (
    "processed_at",
    "processing_timestamp",
    "message_id",
    "source_topic",
    "destination_topic",
    "enrichment_version",
    "enrichment_type",
    "original_message_size",
    "enriched_message_size",
    "processing_node",
)
OVERWRITTEN_KEYS = tuple(key for key in METADATA_KEYS if key != "message_id")

# Wire format constants.
ENRICHED = "basic_metadata"
ENVELOPE = "error_handling"
ENVELOPE_ERROR = "Failed to parse message"
DEFAULT_SOURCE = "topic-a"
DEFAULT_SINK = "topic-b"

# Cheap prefilter: in an outline, every overwritten key matches one of these few substrings.
_OVERWRITE_MARKERS = ('\n"process', '\n"enrich', '_topic": ', '_message_size": ')

_WORKING_COLUMNS = (
    # Per-record settings.
    "_now",
    "_source",
    "_sink",
    "_id_suffix",
    # Whether the object has keys that will be overwritten.
    "_collides",
    # The values to write. The default id is null if the object already has an id.
    "_iso",
    "_millis",
    "_default_id",
    "_original_size",
    "_enriched_size",
    # The outline of the enricher's keys, and the flat outlines of the metadata and the message.
    "_custom",
    "_stamp",
    "_members",
)


@dataclass(frozen=True, eq=False)
class Enrichment:
    """Settings for the metadata that enrichment adds to each message.

    Attributes:
        source_topic: The source topic name, or a column that provides it per record.
        sink_topic: The destination topic name, or a column that provides it per record.
        clock: The processing time. Defaults to the current time, evaluated once per query or
            micro-batch; a column such as the arrival time makes reruns deterministic. A null
            value fails the query.
        time_zone: The time zone used to format ``processed_at``.
        node: The value of ``processing_node``.
        version: The value of ``enrichment_version``.
        id_suffix: Appended to default ids, which otherwise collide within a millisecond.
        on_scalar: Whether a bare JSON scalar gets an ``envelope`` or makes the job ``fail``.
        enricher: Custom keys to set after the metadata, from columns of any type. They may
            read the message through ``functions.outline``, and are excluded from the sizes.
    """

    source_topic: str | Column = DEFAULT_SOURCE
    sink_topic: str | Column = DEFAULT_SINK
    clock: Column | None = None
    time_zone: str = "UTC"
    node: str = "taskmanager-1"
    version: str = "1.0"
    id_suffix: Column | None = None
    on_scalar: Literal["envelope", "fail"] = "envelope"
    enricher: Mapping[str, Column] = field(default_factory=dict)

    def __post_init__(self):
        if self.on_scalar not in ("envelope", "fail"):
            raise ValueError(
                f"on_scalar must be 'envelope' or 'fail', not {self.on_scalar!r}"
            )

    def now(self) -> Column:
        """Return the processing timestamp for a record."""
        if self.clock is None:
            return current_timestamp()
        return coalesce(
            self.clock, raise_error("A record's clock is null; give it a fallback")
        )


def enrich(
    records: DataFrame, settings: Enrichment, payload: str = "payload"
) -> DataFrame:
    """Add ``message``: the enriched payload if it is a JSON object, else an error envelope.

    Raises ``ValueError`` if an input column conflicts with an internal one, such as ``_source``.
    """
    _check_column_conflicts(records, (*PARSED_COLUMNS, PARSE_RESULT))
    return with_message(parse(records, payload), settings).drop(*PARSED_COLUMNS)


def with_message(parsed: DataFrame, settings: Enrichment) -> DataFrame:
    """Like ``enrich``, for records that are already parsed."""
    envelope = _envelope_members(_Layout.of(settings))
    members = when(is_object(), _enriched_members(*settings.enricher)).otherwise(
        envelope
    )
    return _with_message_text(
        _with_stamp(check_scalars(parsed, settings), settings), members
    )


def with_enriched_message(objects: DataFrame, settings: Enrichment) -> DataFrame:
    """Like ``with_message``, for records known to be objects. Requires only the outline column."""
    return _with_message_text(
        _with_stamp(objects, settings), _enriched_members(*settings.enricher)
    )


def check_scalars(parsed: DataFrame, settings: Enrichment) -> DataFrame:
    """In strict mode, fail the query on a bare scalar, with an error identifying the record."""
    if settings.on_scalar != "fail":
        return parsed
    record = struct(
        *(f"`{name}`" for name in parsed.columns if name not in PARSED_COLUMNS)
    )
    error_message = json_text.concat("Payload is a bare JSON scalar: ", to_json(record))
    kind = when(col(KIND) == "scalar", raise_error(error_message)).otherwise(col(KIND))
    return parsed.withColumn(KIND, kind)


def with_metadata(objects: DataFrame, settings: Enrichment) -> DataFrame:
    """Add the ten metadata fields to parsed objects, as typed columns.

    An existing id may be any JSON value: ``message_id`` holds it only if it is a string,
    while ``message_id_json`` always holds its canonical JSON.
    """
    message_id = coalesce("_default_id", outline.get_member("message_id"))
    columns = _typed_columns(settings, ENRICHED) | {
        "processed_at": col("_iso"),
        "message_id": json_text.unquote(message_id),
        "message_id_json": message_id,
        "original_message_size": outline.size(),
        "enriched_message_size": col("_enriched_size"),
        "processing_node": lit(settings.node),
    }
    return _with_values(objects, settings).withColumns(columns).drop(*_WORKING_COLUMNS)


def with_envelope_fields(
    invalid_records: DataFrame, settings: Enrichment, payload: str = "payload"
) -> DataFrame:
    """Add the nine fields of the error envelope to parsed records, as typed columns."""
    error_fields = {
        "error": lit(ENVELOPE_ERROR),
        "original_message": col(payload),
        "error_details": json_text.unquote(col(REASON)),
    }
    return invalid_records.withColumns(
        error_fields | _typed_columns(settings, ENVELOPE)
    )


def find_overwrites(objects: DataFrame, settings: Enrichment) -> DataFrame:
    """Return one row per producer field that enrichment overwrites due to a key collision.

    Adds ``key_name``, the canonical ``old_json`` and ``new_json``, and a ``changed`` flag.
    """
    colliding = _with_stamp(objects.where(_has_overwritten_key()), settings)
    lines = colliding.withColumn("_line", explode(outline.lines(keys=OVERWRITTEN_KEYS)))
    key = outline.line_key("_line")
    values = {
        "key_name": json_text.inner(key),
        "old_json": outline.line_value("_line"),
        "new_json": outline.get_member_by_column(key, _stamp_outline()),
    }
    changed = col("old_json") != col("new_json")
    return (
        lines.withColumns(values)
        .withColumn("changed", changed)
        .drop("_line", *_WORKING_COLUMNS)
    )


class _Layout(NamedTuple):
    """Settings that are constant across records. A topic is None if it is set per record."""

    source: str | None
    sink: str | None
    version: str
    node: str

    @classmethod
    def of(cls, settings: Enrichment) -> "_Layout":
        topics = settings.source_topic, settings.sink_topic
        static_topics = (
            None if isinstance(topic, Column) else topic for topic in topics
        )
        return cls(*static_topics, settings.version, settings.node)


def _check_column_conflicts(records: DataFrame, reserved: tuple[str, ...]) -> None:
    if conflicts := [name for name in records.columns if name.lower() in reserved]:
        raise ValueError(
            f"Enrichment would overwrite the columns {conflicts}; rename them first"
        )


def _with_values(parsed: DataFrame, settings: Enrichment) -> DataFrame:
    """Add the per-record values as columns, so that each is computed only once."""
    _check_column_conflicts(parsed, _WORKING_COLUMNS)
    if set(settings.enricher).isdisjoint(METADATA_KEYS):
        has_collision = _has_overwritten_key(*settings.enricher)
    else:
        has_collision = is_object() if KIND in parsed.columns else lit(True)
    columns = {"_now": settings.now(), "_collides": has_collision}
    for name, topic in (
        ("_source", settings.source_topic),
        ("_sink", settings.sink_topic),
    ):
        if isinstance(topic, Column):
            columns[name] = json_text.quote(topic)
    if settings.id_suffix is not None:
        columns["_id_suffix"] = settings.id_suffix
    if settings.enricher:
        types = (f.dataType for f in parsed.select(*settings.enricher.values()).schema)
        json_values = map(_to_canonical_json, settings.enricher.values(), types)
        columns["_custom"] = outline.of(dict(zip(settings.enricher, json_values)))
    return (
        parsed.withColumns(columns)
        .withColumns(_value_texts(settings.time_zone, "_id_suffix" in columns))
        .withColumn("_enriched_size", _enriched_size(settings.version))
    )


def _with_stamp(parsed: DataFrame, settings: Enrichment) -> DataFrame:
    return _with_values(parsed, settings).withColumn(
        "_stamp", _stamp(_Layout.of(settings))
    )


def _with_message_text(records: DataFrame, members: Column) -> DataFrame:
    df = records.withColumn("_members", members)
    return df.withColumn("message", outline.wrap_in_brackets(col("_members"))).drop(
        *_WORKING_COLUMNS
    )


@reused
def _has_overwritten_key(*custom_keys: str) -> Column:
    has_marker = reduce(or_, map(col(OUTLINE_COLUMN).contains, _OVERWRITE_MARKERS))
    return reduce(
        or_,
        map(outline.has, custom_keys),
        has_marker & outline.has_any_key(OVERWRITTEN_KEYS),
    )


@reused
def _value_texts(time_zone: str, suffixed: bool) -> dict[str, Column]:
    millis = unix_millis("_now").cast("string")
    if suffixed:
        default_id = json_text.quote(concat_ws("_", lit("msg"), millis, "_id_suffix"))
    else:
        default_id = json_text.concat('"msg_', millis, '"')
    return {
        "_iso": clock.format_iso_timestamp("_now", time_zone),
        "_millis": millis,
        "_default_id": when(~outline.has("message_id"), default_id),
        "_original_size": outline.size().cast("string"),
    }


def _timestamp_fields() -> dict[str, Column]:
    processed_at = json_text.concat('"', col("_iso"), '"')
    return {"processed_at": processed_at, "processing_timestamp": col("_millis")}


def _tags(
    source: str | None, sink: str | None, version: str, kind: str
) -> dict[str, str | Column]:
    return {
        "source_topic": col("_source") if source is None else json.dumps(source),
        "destination_topic": col("_sink") if sink is None else json.dumps(sink),
        "enrichment_version": json.dumps(version),
        "enrichment_type": json.dumps(kind),
    }


@reused
def _enriched_size(version: str) -> Column:
    """Compute the message size before ``enriched_message_size`` and ``processing_node`` are set.

    The wire format measures it with the default topic names, regardless of the actual ones.
    """
    fields = _timestamp_fields() | _tags(
        DEFAULT_SOURCE, DEFAULT_SINK, version, ENRICHED
    )
    fields["original_message_size"] = col("_original_size")
    retained = when(col("_collides"), outline.drop_keys(fields)).otherwise(
        col(OUTLINE_COLUMN)
    )
    id_size = coalesce(
        outline.serialized_length({"message_id": col("_default_id")}), lit(0)
    )
    return (
        octet_length(retained).cast("long")
        + outline.serialized_length(fields)
        + id_size
    )


@reused
def _stamp(layout: _Layout) -> Column:
    """Serialize the metadata members as a flat outline, since they are usually just appended."""
    default_id = coalesce(outline.of({"message_id": col("_default_id")}, " "), lit(""))
    other_fields = _tags(layout.source, layout.sink, layout.version, ENRICHED) | {
        "original_message_size": col("_original_size"),
        "enriched_message_size": col("_enriched_size").cast("string"),
        "processing_node": json.dumps(layout.node),
    }
    return concat(
        outline.of(_timestamp_fields(), " "), default_id, outline.of(other_fields, " ")
    )


def _stamp_outline() -> Column:
    """Restore the line breaks in ``_stamp``. No value is nested, so every key starts a member."""
    return regexp_replace("_stamp", r' (?="\w++": )', "\n")


@reused
def _enriched_members(*custom_keys: str) -> Column:
    custom_columns = ["_custom"] if custom_keys else []
    combined = concat(OUTLINE_COLUMN, _stamp_outline(), *custom_columns)
    deduplicated = outline.flat(
        outline.deduplicate_keys([*METADATA_KEYS, *custom_keys], combined)
    )
    appended = concat(outline.flat(), "_stamp", *map(outline.flat, custom_columns))
    return when(col("_collides"), deduplicated).otherwise(appended)


@reused
def _envelope_members(layout: _Layout) -> Column:
    error_fields = {
        "error": json.dumps(ENVELOPE_ERROR),
        "original_message": col(ORIGINAL),
        "error_details": col(REASON),
    }
    tags = _tags(layout.source, layout.sink, layout.version, ENVELOPE)
    return outline.of(error_fields | _timestamp_fields() | tags, " ")


def _typed_columns(settings: Enrichment, enrichment_type: str) -> dict[str, Column]:
    return {
        "processed_at": clock.format_iso_timestamp(settings.now(), settings.time_zone),
        "processing_timestamp": unix_millis(settings.now()),
        "source_topic": lit(settings.source_topic),
        "destination_topic": lit(settings.sink_topic),
        "enrichment_version": lit(settings.version),
        "enrichment_type": lit(enrichment_type),
    }


def _to_canonical_json(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return json_text.quote(value)
    encoded = json_text.encode(value, data_type)
    if isinstance(data_type, (IntegralType, BooleanType)):
        return encoded
    return codec.canonical(encoded)
