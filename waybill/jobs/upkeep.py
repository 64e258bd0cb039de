"""Maintenance jobs that compact stored logs and erase data for closed accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs.common import get_sink_table
from waybill.operators.compaction import HourlyLog
from waybill.operators.erasure import erase_closed
from waybill.plans.workspace import new_folder, scratch_folder, store
from waybill.sources.tables import table

LOG_TABLES = ("source_messages", "sent_messages", "sink_messages")


def compact_sink_files(
    spark: SparkSession,
    tables_dir: str,
    cutoff_date: date = date(2025, 2, 28),
    target_bytes: int = 128 * 10**6,
) -> DataFrame:
    """Write sink records partitioned by hour, then compact each day before ``cutoff_date``.

    Small files slow down reads, so each completed day is merged into a few large files. Returns
    all records after compaction, with their file and whether that file was compacted.
    """
    sink_table = get_sink_table(tables_dir)
    hourly_log = HourlyLog(spark, new_folder(spark, "compaction"), sink_table.schema)
    hourly_log.append(0, sink_table.scan(spark))
    hourly_log.compact(cutoff_date, target_bytes)
    return hourly_log.read()


def erase_closed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the records of users without a profile from copies of the three topic logs.

    The copies are rewritten without those records and verified, and the initial copies are then
    deleted. Returns each removed record with the reason for its removal.
    """
    profiles_df = table(tables_dir, "user_profiles").scan(spark)
    logs = {name: table(tables_dir, name).read(spark) for name in LOG_TABLES}
    with scratch_folder(spark, "copies") as temp_dir:
        log_copies = {
            name: store(log_df, f"{temp_dir}/{name}") for name, log_df in logs.items()
        }
        return erase_closed(log_copies, profiles_df, new_folder(spark, "erased"))
