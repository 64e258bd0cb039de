"""Enrich schemaless JSON messages in Spark batch and streaming jobs."""

from waybill.operators.enrich import Enrichment, enrich
from waybill.operators.filters import Drop
from waybill.operators.parse import parse
from waybill.operators.publish import publish
from waybill.session import build_session
from waybill.sources.folders import LineFolder, RecordFolder, Table
from waybill.sources.kafka import Kafka
from waybill.streaming.job import Job

__all__ = [
    "Drop",
    "Enrichment",
    "Job",
    "Kafka",
    "LineFolder",
    "RecordFolder",
    "Table",
    "build_session",
    "enrich",
    "parse",
    "publish",
]
