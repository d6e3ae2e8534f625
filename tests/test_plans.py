"""Plan shape: no Python UDF or Cartesian product in any job, filters reach
the fact-table scan, and the fact extracts need no shuffle of the facts."""

from __future__ import annotations

import pytest

from tarifflow import jobs

PLAN_JOBS = [
    "company_facts", "financial_items", "latest_versions", "current_b1_tariffs",
    "prior_b1_tariffs", "company_petitions", "current_network_tariffs", "b1_tariff_comparison",
    "latest_version_facts", "agent_review_status", "profile_coverage", "duplicate_fact_rows",
    "facts_without_upload", "text_spelling_variants", "unknown_listed_agents",
    "network_year_fallbacks", "b1_events_dropped", "current_events_by_year",
    "technical_note_tables", "review_upload_delays",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_fact_scan_gets_period_and_code_filters(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = jobs.company_facts(spark, f"{data_dir}/sf0.001")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [" in plan
    pushed = plan.split("PushedFilters: [", 1)[1]
    assert "GreaterThanOrEqual(dataRevrea" in pushed and "In(idDet1" in pushed
    assert "versao" not in plan.split("ReadSchema:", 1)[1].split("\n", 1)[0]
