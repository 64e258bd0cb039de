"""As-of join: match each fact to the version in effect at its time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, collect_list, count, struct

from waybill.plans import running
from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage

# Histories with up to this many versions are collected into a single array per key.
MAX_SHORT_HISTORY = 32


def asof_join(facts: DataFrame, versions: DataFrame, key: str, time: str) -> DataFrame:
    """Add the struct ``version``: the key's latest row of ``versions`` at or before ``time``.

    Both sides must have ``key`` and the integer ``time``, and that pair must be unique in
    ``versions``. No fact is joined to more than ``MAX_SHORT_HISTORY`` versions. Keys with a longer
    history use a slower window-based join, which handles any number of versions and facts per key.
    """
    values = [name for name in versions.columns if name not in (key, time)]
    versions = stage(
        versions.select(key, time, struct(time, *values).alias("version")), "asof"
    )
    history_flags = versions.groupBy(key).agg(
        (count("*") > MAX_SHORT_HISTORY).alias("_long")
    )
    skewed_keys = Lookup(history_flags.where("_long"), key)
    if skewed_keys.size == 0:
        return _asof_join_by_array(facts, versions, key, time)

    facts = stage(skewed_keys.attach(facts), "asof")
    is_skewed = col("_long").isNotNull()
    array_joined = _asof_join_by_array(
        facts.where(~is_skewed),
        skewed_keys.attach(versions, "left_anti", rereadable=True),
        key,
        time,
    )
    window_joined = _asof_join_by_window(
        facts.where(is_skewed),
        skewed_keys.attach(versions, "left_semi", rereadable=True),
        key,
        time,
    )
    return array_joined.unionByName(window_joined).drop("_long")


def _asof_join_by_array(
    facts: DataFrame, versions: DataFrame, key: str, time: str
) -> DataFrame:
    histories = Lookup(
        versions.groupBy(key).agg(collect_list("version").alias("_history")), key
    )
    candidates = F.filter("_history", lambda version: version[time] <= col(time))
    return (
        histories.attach(facts)
        .withColumn("version", array_max(candidates))
        .drop("_history")
    )


def _asof_join_by_window(
    facts: DataFrame, versions: DataFrame, key: str, time: str
) -> DataFrame:
    """Forward-fill versions over the distinct fact and version times, then join to the facts."""
    combined = (
        facts.select(key, time).dropna().unionByName(versions, allowMissingColumns=True)
    )
    time_points = stage(
        combined.groupBy(key, time).agg(F.max("version").alias("version")), "asof"
    )
    timeline = running.with_running_aggregates(
        time_points, [key], col(time), _earlier=running.running_max(col("version"))
    )
    filled = timeline.select(
        key, time, coalesce("version", "_earlier").alias("version")
    )
    return Lookup(filled, key, time).attach(facts, rereadable=True)
