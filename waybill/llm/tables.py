"""Schemas and reader for the corpus tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from waybill.sources import tables
from waybill.sources.folders import Table

SCHEMAS = {
    "documents": tables.SCHEMAS["documents"],
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``folder``, with enough partitions to use all cores."""
    return Table(f"{folder}/{name}.parquet", SCHEMAS[name]).read(spark)
