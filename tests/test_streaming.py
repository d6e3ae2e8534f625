"""Streaming jobs: rows arrive in several drops (some late and out of
order), the stream is restarted from its checkpoint between drops, and the
final state equals the batch result over the whole table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarifflow.plans import extracts as X
from tarifflow.sources.requests import plan_requests
from tarifflow.sources.schemas import TARIFF_FACTS
from tarifflow.sources.tables import read_table
from tarifflow.streaming import facts as SF
from tarifflow.streaming import uploads as SU

from helpers import rows_of


def _drops(df, n=3):
    """Split a table into ``n`` drops by a hash of its rows, so every drop
    mixes old and new review dates (late and out-of-order arrivals)."""
    bucket = F.abs(F.xxhash64(*df.columns)) % n
    return [df.where(bucket == i) for i in range(n)]


def test_upload_streams_resume_and_match_batch(spark, data_dir, work_dir):
    root = f"{data_dir}/odd"
    uploads = read_table(spark, "upload_log", f"{root}/upload_log.parquet")
    source = f"{work_dir}/source"
    latest_out, latest_ckpt = f"{work_dir}/latest", f"{work_dir}/latest_ckpt"
    prog_out, prog_ckpt = f"{work_dir}/progress", f"{work_dir}/progress_ckpt"
    old_first = uploads.orderBy(F.col("dataRevrea").desc())
    drops = _drops(old_first)
    for i, drop in enumerate(drops):
        # Each drop lands as its own folder of parquet files in the watched folder.
        drop.write.mode("overwrite").parquet(f"{source}/drop={i}")
        SU.upload_latest_stream(spark, source, latest_out, latest_ckpt)
        SU.upload_progress_stream(spark, source, prog_out, prog_ckpt)

    want_latest = X.latest_uploads(uploads).select(*SU.LATEST_COLUMNS)
    assert rows_of(SU.read_latest(spark, latest_out).toPandas()) == rows_of(want_latest.toPandas())
    want_prog = SU.upload_counters(uploads)
    assert rows_of(SU.read_progress(spark, prog_out).toPandas()) == rows_of(want_prog.toPandas())


def test_fact_streams_land_every_row_once(spark, data_dir, work_dir):
    root = f"{data_dir}/odd"
    facts = read_table(spark, "tariff_facts", f"{root}/tariff_facts.parquet")
    requests = read_table(spark, "review_requests", f"{root}/review_requests.parquet")
    scope = plan_requests(requests)
    source = f"{work_dir}/facts"
    out, ckpt = f"{work_dir}/landed", f"{work_dir}/landed_ckpt"
    cf_out, cf_ckpt = f"{work_dir}/cf", f"{work_dir}/cf_ckpt"
    for i, drop in enumerate(_drops(facts)):
        drop.write.mode("overwrite").parquet(f"{source}/drop={i}")
        SF.fact_ingest_stream(spark, source, out, ckpt)
        SF.company_facts_stream(spark, source, scope, cf_out, cf_ckpt)
    # Running again with nothing new adds nothing.
    SF.fact_ingest_stream(spark, source, out, ckpt)

    columns = [f.name for f in TARIFF_FACTS.fields]
    landed = spark.read.parquet(out)
    assert rows_of(landed.select(*columns).toPandas()) == rows_of(facts.toPandas())
    assert landed.where(F.col("Ano") != F.year("dataRevrea")).count() == 0
    want = X.company_facts(facts, scope)
    got = spark.read.schema(want.schema).parquet(cf_out)
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())


def test_a_large_year_is_written_by_many_tasks(spark, data_dir, work_dir):
    facts = read_table(spark, "tariff_facts", f"{data_dir}/sf0.01/tariff_facts.parquet")
    year = F.year("dataRevrea")
    # The backlog is one year's facts copied eight times, beside a few rows of other years.
    one = facts.groupBy(year.alias("y")).count().orderBy(F.desc("count")).first()["y"]
    for i in range(8):
        facts.where(year == one).coalesce(1).write.parquet(f"{work_dir}/src/drop={i}")
    facts.where(year != one).limit(500).coalesce(1).write.parquet(f"{work_dir}/src/drop=8")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    files = {}
    for advised in ("16k", "64m"):
        before = spark.conf.get(size)
        spark.conf.set(size, advised)
        try:
            SF.fact_ingest_stream(spark, f"{work_dir}/src", f"{work_dir}/{advised}",
                                  f"{work_dir}/{advised}-checkpoint")
        finally:
            spark.conf.set(size, before)
        landed = spark.read.parquet(f"{work_dir}/{advised}")
        assert landed.count() == spark.read.parquet(f"{work_dir}/src").count()
        files[advised] = landed.where(F.col("Ano") == one).select(
            F.input_file_name()).distinct().count()
    assert files["16k"] > 1 and files["64m"] == 1


def test_company_facts_stream_without_broadcast(spark, data_dir, work_dir, monkeypatch):
    from tarifflow.operators import joins
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    root = f"{data_dir}/sf0.001"
    facts = read_table(spark, "tariff_facts", f"{root}/tariff_facts.parquet")
    scope = plan_requests(read_table(spark, "review_requests", f"{root}/review_requests.parquet"))
    facts.write.parquet(f"{work_dir}/src/drop=0")
    SF.company_facts_stream(spark, f"{work_dir}/src", scope, f"{work_dir}/out", f"{work_dir}/ck")
    want = X.company_facts(facts, scope)
    got = spark.read.schema(want.schema).parquet(f"{work_dir}/out")
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())


def test_state_function_loads_without_this_package(tmp_path):
    """Executors get the per-review state function by value: it must load in
    a Python process that cannot import this package."""
    import subprocess
    import sys

    from pyspark import cloudpickle

    payload = cloudpickle.dumps(SU._review_latest_fn())
    probe = ("import pickle, sys; f = pickle.loads(sys.stdin.buffer.read()); "
             "import importlib.util; "
             "print(callable(f), importlib.util.find_spec('tarifflow') is None)")
    done = subprocess.run([sys.executable, "-c", probe], input=payload, cwd=tmp_path,
                          capture_output=True, env={"PATH": "/usr/bin:/bin"}, timeout=120)
    assert done.returncode == 0, done.stderr.decode()
    assert done.stdout.decode().split() == ["True", "True"]
