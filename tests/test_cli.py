"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

from tarifflow.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "company_facts" in names and "review_report" in names
    assert not any(n.startswith("_") for n in names)


def test_stream_job_continues_in_its_work_folder(spark, data_dir, work_dir):
    """New fact files arrive between two runs; no row is lost or repeated."""
    facts = spark.read.parquet(f"{data_dir}/sf0.001/tariff_facts.parquet")
    run = ["run", "fact_ingest_stream", "--root", work_dir, "--work", f"{work_dir}/kept", "--show", "1"]
    for half in ("IdAgente % 2 = 0", "IdAgente % 2 = 1"):
        facts.where(half).write.mode("append").parquet(f"{work_dir}/tariff_facts.parquet")
        assert main(run) == 0
    landed = spark.read.parquet(f"{work_dir}/kept/out").select(facts.columns)
    assert landed.exceptAll(facts).count() == facts.exceptAll(landed).count() == 0


def test_run_writes_the_result(spark, data_dir, work_dir):
    out = f"{work_dir}/petitions"
    assert main(["run", "company_petitions", "--root", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns[:2] == ["request_id", "pos"]
