"""The tariff-effect summary agrees with a brute-force computation: exact
counts and extremes, quartiles within the sketch's rank error."""

from __future__ import annotations

import numpy as np

from tarifflow.plans.technical_notes import effect_distribution
from tarifflow.sources.tables import read_table


def test_effect_summary_matches_brute_force(spark, data_dir):
    for folder in ("sf0.1", "odd"):
        events = read_table(spark, "tariff_events", f"{data_dir}/{folder}/tariff_events.parquet")
        got = {r.Ano: r for r in effect_distribution(events).collect()}
        pdf = events.toPandas()
        kind = pdf["TipoEvento"]
        ordinary = kind.isna() | (kind.str.rstrip(" ").str.lower() == "ordinário")
        pdf = pdf[ordinary & pdf["EfeitoMedio"].notna()]
        pdf = pdf.assign(Ano=pdf["DataVigencia"].map(lambda d: d.year))
        assert set(got) == set(pdf["Ano"])
        for year, group in pdf.groupby("Ano"):
            values = np.sort(group["EfeitoMedio"].to_numpy())
            row = got[year]
            assert row.acts == len(values)
            assert row.min_effect == values[0] and row.max_effect == values[-1]
            for q, value in ((0.25, row.q1_effect), (0.5, row.median_effect),
                             (0.75, row.q3_effect)):
                rank = np.searchsorted(values, value, side="left")
                assert abs(rank / len(values) - q) <= 1.0 / len(values) + 0.01
