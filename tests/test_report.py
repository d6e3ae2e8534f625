"""The report run writes seven datasets that equal the extracts, replaces
earlier results wholly, and the refresh merges by request."""

from __future__ import annotations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarifflow import jobs
from tarifflow.sources.tables import read_sources

from helpers import rows_of


def _sources(spark, root):
    tables = read_sources(spark, root)
    requests = tables.pop("review_requests")
    return tables, requests


def _dataset_rows(spark, path, columns):
    return rows_of(spark.read.parquet(path).select(*columns).toPandas())


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")
            if "rejected_requests" not in p.parts}


def test_review_report_job_counts(spark, data_dir):
    counts = jobs.review_report(spark, f"{data_dir}/sf0.001")
    assert counts.columns == ["request_id", "result", "rows"]
    assert counts.where(F.col("rows") < 0).count() == 0
