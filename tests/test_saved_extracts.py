"""Saved extract texts run with bound parameters; the company-facts text
agrees with a brute-force computation in pandas."""

from __future__ import annotations

import pandas as pd

from tarifflow.functions.profiles import GENERAL_PROFILE, UC_RECODE
from tarifflow.plans import saved_extracts as E
from tarifflow.sources.tables import read_sources

from helpers import rows_of


def test_company_facts_text_matches_brute_force(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        tables = read_sources(spark, f"{data_dir}/{folder}")
        params = E.latest_sheet_parameters(tables["review_requests"])
        got = E.run_saved_extract(spark, E.COMPANY_FACTS_TEXT, tables, params).toPandas()

        facts = tables["tariff_facts"].toPandas()
        dates = pd.to_datetime(facts["dataRevrea"])
        keep = ((dates.dt.year == params["ano"]) & (dates.dt.month == params["mes"])
                & facts["IdAgente"].isin(params["agentes"]))
        for col, values in GENERAL_PROFILE.items():
            keep &= facts[col].isin(values)
        want = facts[keep].copy()
        want["Ano"] = pd.to_datetime(want["dataRevrea"]).dt.year
        want["id_UC"] = want["id_UC"].map(lambda v: UC_RECODE.get(v, v))
        want = want[list(got.columns)]
        assert rows_of(got) == rows_of(want)


def test_positional_parameters(spark, data_dir):
    tables = read_sources(spark, f"{data_dir}/sf0.001", names=("petitions",))
    text = "SELECT count(*) AS n FROM petitions WHERE idAgente = ? AND year(DataRevRea) = ?"
    row = tables["petitions"].where("DataRevRea IS NOT NULL").first()
    got = E.run_saved_extract(spark, text, tables, [row.idAgente, row.DataRevRea.year])
    assert got.first().n >= 1
