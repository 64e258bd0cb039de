"""Load schemaless messages into a typed table, evolving its schema as new keys appear."""

import json
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    concat_ws,
    desc,
    inline,
    lit,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import DataStreamWriter

from waybill.functions import codec, json_text, outline
from waybill.operators.parse import parse_objects
from waybill.plans.workspace import store
from waybill.sources import filesystem
from waybill.sources.batch_tables import AppendTable

RESCUED = "rescued"

# A ``json`` column holds the canonical text of objects, arrays and integers beyond 64 bits.
_TYPES = {
    "bigint": LongType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
    "json": StringType(),
    "string": StringType(),
}
_MAX_EXACT_DOUBLE_INT = 2**53


class KeyColumn(NamedTuple):
    """The column name and type for a top-level key. ``quoted_key`` is canonical JSON text."""

    name: str
    quoted_key: str
    type: str


class EvolvingTable:
    """An append-only table with schema evolution and one row per JSON object.

    Each row has the record columns in ``base_schema``, one column per key, and ``rescued``.

    A column is added in the first batch where its key has a non-null value, and its type is fixed
    to the key's most frequent type in that batch. Values with a mismatched type go unchanged into
    the JSON object ``rescued``, except for integers that a double column can represent exactly.
    Once there are ``max_keys`` key columns, values of the least frequent new keys are rescued too.
    In a string column, an unpaired surrogate becomes a question mark, since UTF-8 can't encode it.

    The schema is committed with each batch, and existing files are never rewritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, base_schema: str, max_keys: int = 10_000
    ):
        self.table = AppendTable(spark, path, f"{base_schema}, {RESCUED} string")
        self._fixed = self.table.schema
        self._max_keys = max_keys

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends records, skipping any that aren't JSON objects."""
        return records.writeStream.foreachBatch(
            lambda batch, batch_id: self.apply(batch_id, batch)
        )

    def apply(self, batch_id: int, records: DataFrame) -> None:
        """Append one micro-batch, adding columns for new keys.

        Object members are read twice: to infer types and to extract values. They are staged in
        temporary Parquet files, which Spark splits by size. A cached partition can't be split,
        and would repeat every key and type in every row.
        """
        base_columns = self._fixed.names[:-1]
        parsed = parse_objects(records).select(
            *base_columns, _members().alias("_members")
        )
        with filesystem.temporary_folder(
            self.table.spark, self.table.path, "batch"
        ) as staging_dir:
            staged = store(parsed, f"{staging_dir}/members")
            columns = self._extended(self.columns(), staged.select(inline("_members")))
            self._declare(columns)
            types_json = json.dumps(
                {column.quoted_key: column.type for column in columns}
            )
            split_exprs = _split(
                json_text.decode(lit(types_json), "map<string, string>")
            )
            typed = staged.select(*base_columns, *split_exprs).select(
                *base_columns, RESCUED, *map(_typed_column, columns)
            )
            self.table.append(batch_id, typed, lambda: {"columns": columns})

    def columns(self) -> list[KeyColumn]:
        """Return the key columns in the order they were added."""
        return [
            KeyColumn(*column) for column in self.table.last_counts().get("columns", [])
        ]

    def read(self) -> DataFrame:
        """Read all rows with the current schema. A column is null in rows that predate it."""
        self._declare(self.columns())
        return self.table.read()

    def stored_json(self) -> Column:
        """Serialize a row's non-null key columns as a canonical JSON object with sorted keys."""

        def encode_member(column: KeyColumn) -> Column:
            value = col(column.name)
            text = (
                value
                if column.type == "json"
                else json_text.encode(value, _TYPES[column.type])
            )
            return when(
                value.isNotNull(), json_text.concat(column.quoted_key, ":", text)
            )

        sorted_columns = sorted(
            self.columns(), key=lambda column: json.loads(column.quoted_key)
        )
        return codec.canonical(
            json_text.concat(
                "{", concat_ws(",", *map(encode_member, sorted_columns)), "}"
            )
        )

    def _declare(self, columns: list[KeyColumn]) -> None:
        key_fields = (
            StructField(column.name, _TYPES[column.type]) for column in columns
        )
        self.table.schema = StructType([*self._fixed, *key_fields])

    def _extended(
        self, columns: list[KeyColumn], members: DataFrame
    ) -> list[KeyColumn]:
        """Return ``columns`` followed by columns inferred for new keys, most frequent first."""
        known_keys = json.dumps([column.quoted_key for column in columns])
        new_keys = (
            members.groupBy("key", "type")
            .count()
            .where(
                ~array_contains(
                    json_text.decode(lit(known_keys), "array<string>"), col("key")
                )
            )
            .groupBy("key")
            .agg(
                min_by("type", struct(-col("count"), "type")), F.sum("count").alias("n")
            )
            .orderBy(desc("n"), "key")
        )
        used_names = {name.lower() for name in self._fixed.names} | {
            column.name for column in columns
        }
        new_columns = []
        for key, type_name, _ in new_keys.take(max(self._max_keys - len(columns), 0)):
            new_columns.append(
                KeyColumn(_column_name(json.loads(key), used_names), key, type_name)
            )
            used_names.add(new_columns[-1].name)
        return columns + new_columns


def _column_name(key: str, used_names: set[str]) -> str:
    """Sanitize a key into a unique column name.

    Unlike column names, keys can contain any text and can differ only in case.
    """
    name = base_name = re.sub("[^a-z0-9_]+", "_", key.lower())[:64] or "_"
    suffix = 1
    while name in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name


def _members() -> Column:
    """Extract an object's non-null members as canonical ``key`` and ``value``, plus ``type``."""

    def parse_member(line: Column) -> Column:
        key = outline.line_key(line)
        value = outline.line_value(line)
        return struct(key.alias("key"), value.alias("value"))

    def with_type(member: Column) -> Column:
        # A failed cast throws internally, which is expensive, so only try to cast integers.
        integer_type = when(member.value.try_cast("long").isNull(), "json").otherwise(
            "bigint"
        )
        scalar_type = json_text.type_name(
            member.value, integer=integer_type, fraction="double"
        )
        is_nested = member.value.substr(1, 1).isin("{", "[")
        return member.withField("type", when(is_nested, "json").otherwise(scalar_type))

    non_null = F.filter(
        transform(outline.lines(), parse_member), lambda member: member.value != "null"
    )
    return transform(non_null, with_type)


def _split(column_types: Column) -> tuple[Column, Column]:
    """Split members into a map of those matching the schema and a JSON object of the rest."""

    def matches_schema(member: Column) -> Column:
        expected_type = column_types[member.key]
        is_exact = member.value.try_cast("long").between(
            -_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT
        )
        return (
            (expected_type == member.type) | ((expected_type == "double") & is_exact)
        ).eqNullSafe(True)

    def with_sort_key(member: Column) -> Column:
        text = json_text.concat(member.key, ": ", member.value)
        return struct(json_text.unquote(member.key), text.alias("text"))

    stored = transform(
        F.filter("_members", matches_schema), lambda m: struct(m.key, m.value)
    )
    mismatched = sort_array(
        transform(F.filter("_members", lambda m: ~matches_schema(m)), with_sort_key)
    )
    rescued = json_text.concat("{", array_join(mismatched.text, ", "), "}")
    return map_from_entries(stored).alias("_stored"), rescued.alias(RESCUED)


def _typed_column(column: KeyColumn) -> Column:
    text = col("_stored")[lit(column.quoted_key)]
    value = (
        json_text.unquote(text)
        if column.type == "string"
        else text.cast(_TYPES[column.type])
    )
    return value.alias(column.name)
