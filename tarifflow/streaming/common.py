"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifflow.sources.schemas import SCHEMAS


def watched_path(spark: SparkSession, path: str) -> str:
    """File stream sources watch a folder. A single exported file is watched
    through a glob that matches exactly that file."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` with its declared schema. Bound the
    micro-batch size with ``max_files_per_trigger`` for large backlogs."""
    reader = spark.readStream.schema(SCHEMAS[name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(watched_path(spark, path))


def run_until_caught_up(writer, checkpoint: str):
    """Start a stream with ``availableNow`` (process everything present, in
    bounded batches, then stop) and wait for it. Progress is kept in
    ``checkpoint``, so a restart resumes where the last committed batch
    ended."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
