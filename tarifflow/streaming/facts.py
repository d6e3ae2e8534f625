"""Streaming jobs over arriving fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.plans import extracts as X
from tarifflow.sources.requests import RequestScope
from tarifflow.streaming.common import read_stream, run_until_caught_up


def fact_ingest_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       fmt: str = "parquet", continuous: bool = False,
                       max_files_per_trigger: int | None = None):
    """Land arriving fact rows in a table partitioned by review year ``Ano``.

    Every input row lands once per occurrence (repeats stay repeated); rows
    of old review years arriving late land in their year. The file sink
    records each committed batch in its log, so a restart neither loses nor
    doubles rows, and readers of ``out`` see committed batches only.
    Returns the streaming query (already finished unless ``continuous``).
    """
    stream = read_stream(spark, "tariff_facts", source,
                         max_files_per_trigger=max_files_per_trigger)
    # Adaptive execution measures each batch: small years share a task, and a year with
    # a large backlog is written by as many tasks as its size needs.
    landed = stream.withColumn("Ano", F.year("dataRevrea")).hint("rebalance", "Ano")
    writer = landed.writeStream.format(fmt).partitionBy("Ano").option("path", out)
    if continuous:
        return writer.option("checkpointLocation", checkpoint).start()
    return run_until_caught_up(writer, checkpoint)


def company_facts_stream(spark: SparkSession, source: str, scope: RequestScope,
                         out: str, checkpoint: str, fmt: str = "parquet",
                         continuous: bool = False,
                         max_files_per_trigger: int | None = None):
    """Keep the company_facts extract of a fixed set of cover sheets current
    while fact rows arrive: each batch's matching rows are appended to
    ``out``. The cells are a static, broadcast side of a stateless join, so
    late rows of the requested month count in full."""
    stream = read_stream(spark, "tariff_facts", source,
                         max_files_per_trigger=max_files_per_trigger)
    rows = X.company_facts(stream, scope)
    writer = rows.writeStream.format(fmt).option("path", out)
    if continuous:
        return writer.option("checkpointLocation", checkpoint).start()
    return run_until_caught_up(writer, checkpoint)


FACT_INGEST_SQL = """
SELECT *, CAST(year(dataRevrea) AS INTEGER) AS Ano FROM tariff_facts
"""
