"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution (runtime broadcast of
# small join sides, skew splitting, partition coalescing), UTC session time and
# Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tarifflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs cut lineage and keep streaming progress there, never in a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tarifflow/{name}-{uuid.uuid4().hex[:12]}"


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of source data on
    ``total_cores`` executor cores.

    * Scan splits of 256 MB above 1 TB of input (128 MB below), so a 100 TB
      scan is about 400,000 tasks: many waves, each task small enough to
      stay in memory.
    * Shuffle partitions: one per GiB of input, at least two per core, at
      most 50,000. Adaptive execution then coalesces them towards 128 MB and
      splits skewed ones, so small shuffles (the usual case here: filtered
      or pre-aggregated rows) do not run as many tiny tasks.
    * Runtime broadcast of join sides up to 64 MB, decided on measured
      sizes.
    """
    tb = 1 << 40
    gib = 1 << 30
    shuffle = max(2 * total_cores, min(input_bytes // gib, 50_000))
    return {
        "spark.sql.files.maxPartitionBytes": str((256 if input_bytes > tb else 128) << 20),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 << 20),
    }
