"""Tables for draft technical notes, built from the team's consolidated data.

``tariff_panel`` gives one row per agent and year, ready to chart: the
applied residential B1 tariff (network, energy, total) and its change from
the year before, the average effect of the year's ordinary tariff act, the
mean residential network-use tariff, and the mean B1 tariff fact value of
that year's reviews. Every source is first aggregated to one row per agent
and year (combined map-side), so the joins and the year-over-year window run
over small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.functions import columns as C
from tarifflow.plans import monitoring as M


def tariff_panel(tariff_facts: DataFrame, tariff_events: DataFrame,
                 applied_tariffs: DataFrame, network_tariffs: DataFrame) -> DataFrame:
    applied = (M.residential_tariff_history(applied_tariffs)
               .groupBy(F.col("IdAgente").alias("agent"), F.col("AnoRef").alias("year"))
               .agg(F.avg("TUSD").alias("tusd"), F.avg("TE").alias("te"),
                    F.count(F.lit(1)).alias("tariff_rows")))
    applied = applied.withColumn("total", F.col("tusd") + F.col("te"))
    series = Window.partitionBy("agent").orderBy("year")
    applied = (applied
               .withColumn("_prev_year", F.lag("year").over(series))
               .withColumn("_prev_total", F.lag("total").over(series))
               .withColumn("total_prior",
                           F.when(F.col("_prev_year") == F.col("year") - 1, F.col("_prev_total")))
               .withColumn("change_pct",
                           F.when(F.col("total_prior") != 0,
                                  F.round((F.col("total") / F.col("total_prior") - 1) * 100, 4)))
               .drop("_prev_year", "_prev_total"))

    effects = (tariff_events.where(C.is_ordinary_event())
               .groupBy(F.col("Empresa").alias("agent"), F.year("DataVigencia").alias("year"))
               .agg(F.avg("EfeitoMedio").alias("average_effect_pct"),
                    F.count(F.lit(1)).alias("ordinary_acts")))

    network = (M.network_tariff_history(network_tariffs)
               .groupBy(F.col("AGENTE_TAR").alias("agent"), F.col("AnoRef").alias("year"))
               .agg(F.avg("Tarifa").alias("network_tariff")))

    b1 = (tariff_facts.where(C.b1_profile())
          .groupBy(F.col("IdAgente").alias("agent"), F.year("dataRevrea").alias("year"))
          .agg(F.avg("valor").alias("b1_fact_value")))

    keys = ["agent", "year"]
    panel = (applied.join(effects, keys, "full").join(network, keys, "full")
             .join(b1, keys, "full"))
    return panel.select(
        F.col("agent").alias("IdAgente"), F.col("year").alias("Ano"),
        "tusd", "te", "total", "total_prior", "change_pct", "tariff_rows",
        "average_effect_pct", "ordinary_acts", "network_tariff", "b1_fact_value")


def effect_distribution(tariff_events: DataFrame) -> DataFrame:
    """Per year: how many ordinary acts there were and the spread of their
    average effects (quartiles are approximate, computed with a bounded
    sketch per year)."""
    return (tariff_events.where(C.is_ordinary_event() & F.col("EfeitoMedio").isNotNull())
            .groupBy(F.year("DataVigencia").alias("Ano"))
            .agg(F.count(F.lit(1)).alias("acts"),
                 F.min("EfeitoMedio").alias("min_effect"),
                 F.percentile_approx("EfeitoMedio", [0.25, 0.5, 0.75]).alias("quartiles"),
                 F.max("EfeitoMedio").alias("max_effect"))
            .select("Ano", "acts", "min_effect",
                    F.col("quartiles")[0].alias("q1_effect"),
                    F.col("quartiles")[1].alias("median_effect"),
                    F.col("quartiles")[2].alias("q3_effect"), "max_effect"))


def _residential_sql() -> str:
    return M.RESIDENTIAL_TARIFF_HISTORY_SQL


TARIFF_PANEL_SQL = f"""
WITH applied AS (
  SELECT IdAgente AS agent, AnoRef AS year, avg(TUSD) AS tusd, avg(TE) AS te,
         count(*) AS tariff_rows, avg(TUSD) + avg(TE) AS total
  FROM ({_residential_sql()}) GROUP BY IdAgente, AnoRef
),
applied2 AS (
  SELECT a.*, p.total AS total_prior,
         CASE WHEN p.total <> 0 THEN round((a.total / p.total - 1) * 100, 4) END AS change_pct
  FROM applied a LEFT JOIN applied p ON p.agent = a.agent AND p.year = a.year - 1
),
effects AS (
  SELECT Empresa AS agent, CAST(year(DataVigencia) AS INTEGER) AS year,
         avg(EfeitoMedio) AS average_effect_pct, count(*) AS ordinary_acts
  FROM tariff_events
  WHERE TipoEvento IS NULL OR lower(rtrim(TipoEvento, ' ')) = 'ordinário'
  GROUP BY ALL
),
network AS (
  SELECT AGENTE_TAR AS agent, AnoRef AS year, avg(Tarifa) AS network_tariff
  FROM ({M.NETWORK_TARIFF_HISTORY_SQL}) GROUP BY ALL
),
b1 AS (
  SELECT IdAgente AS agent, CAST(year(dataRevrea) AS INTEGER) AS year, avg(valor) AS b1_fact_value
  FROM ({M.B1_PROFILE_FACTS_SQL}) GROUP BY ALL
),
k AS (
  SELECT agent, year FROM applied UNION SELECT agent, year FROM effects
  UNION SELECT agent, year FROM network UNION SELECT agent, year FROM b1
)
SELECT k.agent AS IdAgente, k.year AS Ano, a.tusd, a.te, a.total, a.total_prior, a.change_pct,
       a.tariff_rows, e.average_effect_pct, e.ordinary_acts, n.network_tariff, b.b1_fact_value
FROM k
LEFT JOIN applied2 a ON a.agent = k.agent AND a.year = k.year
LEFT JOIN effects e ON e.agent = k.agent AND e.year = k.year
LEFT JOIN network n ON n.agent = k.agent AND n.year = k.year
LEFT JOIN b1 b ON b.agent = k.agent AND b.year = k.year
"""
