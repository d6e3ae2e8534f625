"""Streaming jobs over arriving uploads of review workbooks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarifflow.functions import columns as C
from tarifflow.functions.profiles import DRAFT_VERSION
from tarifflow.sources.parts import Part, parts_now, publish, read_parts, write_parts
from tarifflow.sources.schemas import UPLOAD_LOG
from tarifflow.streaming.common import read_stream, run_until_caught_up

LATEST_COLUMNS = ["idComentario", "idagente", "dataRevrea", "versao", "DatadeRegistro"]
LATEST_SCHEMA = T.StructType([UPLOAD_LOG[c] for c in LATEST_COLUMNS])

PROGRESS_SCHEMA = T.StructType([
    T.StructField("idagente", T.IntegerType(), True),
    T.StructField("dataRevrea", T.DateType(), True),
    T.StructField("uploads", T.LongType(), True),
    T.StructField("drafts", T.LongType(), True),
    T.StructField("last_upload", T.TimestampNTZType(), True),
    T.StructField("last_version", T.IntegerType(), True),
])


def upload_counters(uploads: DataFrame) -> DataFrame:
    """Per review: uploads, drafts, the last upload time of any version and
    the highest non-draft version. Works on a batch or a stream."""
    return uploads.groupBy("idagente", "dataRevrea").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count(F.when(C.is_draft(), 1)).alias("drafts"),
        F.max("DatadeRegistro").alias("last_upload"),
        F.max(F.when(~C.is_draft(), F.col("versao"))).alias("last_version"))


# The results of a stream are a store of parts, one for each batch with the reviews that
# it changed. When there are so many, they are merged into one.
BATCHES = 16
REVIEW = ["idagente", "dataRevrea"]


def _write_changes(out: str, schema: T.StructType):
    """A sink for the reviews that a batch changed. A batch that is replayed after a
    restart, though it was published before, changes nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = parts_now(spark, out).get("reviews", {})
        if any(int(part) >= batch_id for part in held):
            return
        name = str(batch_id)

        def written(rows: DataFrame) -> Part:
            run, counts = write_parts(rows.select(*schema.names, F.lit(name).alias("part")), out, "reviews")
            return Part("reviews", name, run, counts.get(name, 0), "")

        new = written(batch)
        if len(held) + 1 < BATCHES:
            publish(spark, out, [new])
        else:
            merged = written(_current(spark, schema, out, [*held.values(), new]))
            publish(spark, out, [merged, *(part._replace(run=None) for part in held.values())])
    return write


def _current(spark: SparkSession, schema: T.StructType, out: str,
             parts: Iterable[Part] | None = None) -> DataFrame:
    """What the last batch that changed a review wrote of it."""
    if parts is None:
        parts = parts_now(spark, out).get("reviews", {}).values()
    rows = read_parts(spark, out, "reviews", schema, parts).withColumn("part", F.col("part").cast("long"))
    last = rows.groupBy(*REVIEW).agg(F.max("part").alias("part"))
    return rows.join(last, [*REVIEW, "part"]).select(schema.names)


def _start(writer, checkpoint: str, continuous: bool):
    if continuous:
        return writer.option("checkpointLocation", checkpoint).start()
    return run_until_caught_up(writer, checkpoint)


def upload_progress_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           fmt: str = "parquet", continuous: bool = False,
                           max_files_per_trigger: int | None = None):
    """Running per-review upload counters, read with :func:`read_progress`.

    The counters are a streaming aggregation whose state (one row per review)
    lives in the checkpoint; late rows update their review's counters. Each batch
    writes the counters that it changed.
    """
    stream = read_stream(spark, "upload_log", source,
                         max_files_per_trigger=max_files_per_trigger)
    writer = (upload_counters(stream).writeStream.outputMode("update")
              .foreachBatch(_write_changes(out, PROGRESS_SCHEMA)))
    return _start(writer, checkpoint, continuous)


_LATEST_OUT = ("idagente int, dataRevrea date, idComentario bigint, versao int, "
               "DatadeRegistro timestamp_ntz")


def _review_latest_fn(draft_version: int = DRAFT_VERSION):
    """Build the per-review state function.

    It is built here, as a closure over plain values, so Spark ships it to
    the executors by value: they need pandas, not this package.
    """

    def review_latest(key, batches, state):
        """Add the new uploads of a review to the kept ones and return those at
        its latest non-draft time.

        The state keeps only the uploads that can still be returned: those at
        the latest time, and later ones (drafts or uploads without a version)
        that a later non-draft upload at their time would bring in.
        """
        import json

        import pandas as pd

        columns = ["idComentario", "versao", "time"]
        parts = [pd.DataFrame(json.loads(state.get[0]), columns=columns)] if state.exists else []
        for new in batches:
            new = new[new["DatadeRegistro"].notna()]
            parts.append(new.assign(
                time=new["DatadeRegistro"].astype("datetime64[us]").astype("int64"))[columns])
        rows = pd.concat([p.astype({"versao": "Int32"}) for p in parts], ignore_index=True)
        latest = rows["time"][(rows["versao"] < draft_version).fillna(False)].max()
        if pd.notna(latest):
            rows = rows[rows["time"] >= latest]
        state.update((rows.to_json(orient="values"),))
        found = rows[rows["time"] == latest]
        yield pd.DataFrame({
            "idagente": key[0], "dataRevrea": key[1], "idComentario": found["idComentario"],
            "versao": found["versao"],
            "DatadeRegistro": found["time"].astype("int64").astype("datetime64[us]")})

    return review_latest


def upload_latest_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                         fmt: str = "parquet", continuous: bool = False,
                         max_files_per_trigger: int | None = None):
    """Keep, per review, the uploads made at its latest non-draft upload time;
    read them with :func:`read_latest`.

    A stateful stream keyed by review keeps, in the checkpointed state store,
    only the uploads that can still be returned, so late and out-of-order uploads
    count in full, nothing is re-read, and the reviews of a large agent spread
    over all tasks. Each batch writes the reviews that it touched. Uploads without
    a time can never be at a latest time and are not kept.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    stream = read_stream(spark, "upload_log", source,
                         max_files_per_trigger=max_files_per_trigger)
    latest = (stream.select(*LATEST_COLUMNS).groupBy("idagente", "dataRevrea")
              .applyInPandasWithState(_review_latest_fn(), _LATEST_OUT, "kept string",
                                      "Update", GroupStateTimeout.NoTimeout))
    writer = latest.writeStream.outputMode("update").foreachBatch(_write_changes(out, LATEST_SCHEMA))
    return _start(writer, checkpoint, continuous)


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    """The current latest uploads kept by :func:`upload_latest_stream`."""
    return _current(spark, LATEST_SCHEMA, out)


def read_progress(spark: SparkSession, out: str) -> DataFrame:
    """The current counters kept by :func:`upload_progress_stream`."""
    return _current(spark, PROGRESS_SCHEMA, out)


UPLOAD_PROGRESS_SQL = """
SELECT idagente, dataRevrea, count(*) AS uploads,
       count(*) FILTER (WHERE versao >= 100) AS drafts,
       max(DatadeRegistro) AS last_upload,
       max(versao) FILTER (WHERE versao < 100) AS last_version
FROM upload_log GROUP BY idagente, dataRevrea
"""
