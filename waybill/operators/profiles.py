"""Attach versioned user attributes to messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from waybill.functions import outline
from waybill.plans.asof import asof_join

_VERSION_COLUMNS = ("user_id", "valid_from", "version_id")


def attribute_columns(profiles: DataFrame) -> list[str]:
    """Return the names of the user attribute columns in a profile table."""
    return [name for name in profiles.columns if name not in _VERSION_COLUMNS]


def newest(profiles: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each user's latest version by ``valid_from`` (nulls lowest), then ``version_id``."""
    value_columns = [
        name for name in attribute_columns(profiles) if name not in extra_keys
    ]
    latest = max_by(
        struct("version_id", *value_columns), struct("valid_from", "version_id")
    )
    keys = ["user_id", *extra_keys]
    return (
        profiles.groupBy(*keys).agg(latest.alias("version")).select(*keys, "version.*")
    )


def with_profile_asof(
    objects: DataFrame, profiles: DataFrame, *columns: str
) -> DataFrame:
    """Select ``columns`` from each message and join the user's profile as of the event time.

    A version with a null ``valid_from`` is valid from the beginning. The profile columns are null
    if there is no user, no event time or no version in effect at that time.
    """
    # Event times are non-negative whole seconds, so round valid_from up to a whole second.
    start = unix_seconds(col("valid_from") + expr("INTERVAL 999999 MICROSECONDS"))
    versions = newest(profiles.withColumn("second", greatest(start, lit(0))), "second")
    actions = objects.select(
        *columns,
        outline.string("user_id").alias("user_id"),
        outline.event_seconds().alias("second"),
    )
    return asof_join(actions, versions, "user_id", "second").select(
        *columns,
        "user_id",
        timestamp_seconds("second").alias("event_time"),
        *(f"version.{name}" for name in ["version_id", *attribute_columns(profiles)]),
    )
