"""Cover-sheet checks and per-cell status lines for the review lead.

Counting views aggregate the source tables to one row per agent and period
before joining the cells, so no fact row is copied per listed cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.functions import columns as C
from tarifflow.functions.periods import prune_years, requested_months, requested_years
from tarifflow.plans import extracts as X
from tarifflow.sources.requests import (RequestScope, cell_is_filled, listed_agent,
                                        rejected_requests, request_is_valid)

_CELLS_SQL = """
cells AS (
  SELECT request_id, pos, ano, mes, CAST(trunc(idAgente) AS INTEGER) AS agent
  FROM review_requests
  WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12
    AND idAgente IS NOT NULL AND NOT isnan(idAgente)
)"""


def load_requests(review_requests: DataFrame, rejected_path: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """The clean list of listed agents: one row per filled cell of a valid
    request, agent id truncated toward zero, repeats and gaps kept.

    When ``rejected_path`` is given, requests that fail validation are
    written there with the failed check (the dataset is replaced).
    """
    if rejected_path is not None:
        (rejected_requests(review_requests).write.mode("overwrite")
         .format(fmt).save(rejected_path))
    return (review_requests.where(request_is_valid() & cell_is_filled())
            .select("request_id", "pos", "ano", "mes", listed_agent().alias("idAgente")))


LOAD_REQUESTS_SQL = """
SELECT request_id, pos, ano, mes, CAST(trunc(idAgente) AS INTEGER) AS idAgente
FROM review_requests
WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12
  AND idAgente IS NOT NULL AND NOT isnan(idAgente)
"""


def request_cell_summary(review_requests: DataFrame) -> DataFrame:
    """One line per request: validity and how its agent cells are filled."""
    filled = cell_is_filled()
    whole = F.col("idAgente") == F.floor("idAgente")
    # Per sheet and agent first, so the distinct agents are plain rows.
    per_agent = review_requests.groupBy(
        "request_id", F.when(filled, listed_agent()).alias("_agent")).agg(
        F.max("ano").alias("_ano"), F.max("mes").alias("_mes"),
        F.count(F.lit(1)).alias("_cells"),
        F.count(F.when(filled, 1)).alias("_filled"),
        F.count(F.when(filled & ~whole, 1)).alias("_fractional"))
    summary = per_agent.groupBy("request_id").agg(
        F.max("_ano").alias("ano"), F.max("_mes").alias("mes"),
        F.sum("_cells").alias("cells"), F.sum("_filled").alias("filled"),
        F.count("_agent").alias("agents"), F.sum("_fractional").alias("fractional"))
    return summary.select(
        "request_id", "ano", "mes",
        F.coalesce(request_is_valid(), F.lit(False)).alias("valid"),
        "cells", "filled", "agents",
        (F.col("filled") - F.col("agents")).alias("repeats"), "fractional")


REQUEST_CELL_SUMMARY_SQL = """
WITH r AS (
  SELECT *, idAgente IS NOT NULL AND NOT isnan(idAgente) AS is_filled FROM review_requests
)
SELECT request_id, max(ano) AS ano, max(mes) AS mes,
       coalesce(max(ano) IS NOT NULL AND max(mes) BETWEEN 1 AND 12, false) AS valid,
       count(*) AS cells,
       count(*) FILTER (WHERE is_filled) AS filled,
       count(DISTINCT CASE WHEN is_filled THEN CAST(trunc(idAgente) AS INTEGER) END) AS agents,
       count(*) FILTER (WHERE is_filled)
         - count(DISTINCT CASE WHEN is_filled THEN CAST(trunc(idAgente) AS INTEGER) END) AS repeats,
       count(*) FILTER (WHERE is_filled AND idAgente <> floor(idAgente)) AS fractional
FROM r GROUP BY request_id
"""


def known_agents(sources: dict[str, DataFrame]) -> DataFrame:
    """Every agent id that appears in any of the six source tables."""
    cols = {"tariff_facts": "IdAgente", "upload_log": "idagente",
            "tariff_events": "Empresa", "applied_tariffs": "IdAgente",
            "petitions": "idAgente", "network_tariffs": "AGENTE_TAR"}
    parts = [sources[t].select(F.col(c).alias("agent")).distinct() for t, c in cols.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def unknown_listed_agents(sources: dict[str, DataFrame], scope: RequestScope) -> DataFrame:
    """Listed cells whose agent appears in none of the six source tables."""
    known = known_agents(sources)
    cells = scope.cells
    return cells.join(known, cells["idAgente"] == known["agent"], "left_anti").select(
        "request_id", "pos", "idAgente")


UNKNOWN_LISTED_AGENTS_SQL = f"""
WITH {_CELLS_SQL.strip()},
known AS (
  SELECT IdAgente AS a FROM tariff_facts UNION SELECT idagente FROM upload_log
  UNION SELECT Empresa FROM tariff_events UNION SELECT IdAgente FROM applied_tariffs
  UNION SELECT idAgente FROM petitions UNION SELECT AGENTE_TAR FROM network_tariffs
)
SELECT request_id, pos, agent AS idAgente FROM cells
WHERE agent IS NULL OR agent NOT IN (SELECT a FROM known WHERE a IS NOT NULL)
"""


def network_year_fallbacks(network_tariffs: DataFrame, scope: RequestScope) -> DataFrame:
    """Per listed cell: the network-tariff year the report chose, its row
    count and how many of its rows met the code conditions. ``matching = 0``
    with ``year_rows > 0`` marks a cell that gets nothing although the other
    year might match."""
    return X.chosen_network_years(network_tariffs, scope)


NETWORK_YEAR_FALLBACKS_SQL = f"""
WITH {_CELLS_SQL.strip()},
y AS (
  SELECT c.request_id, c.pos, c.agent, max(n.AnoRef) AS Y
  FROM cells c LEFT JOIN network_tariffs n
    ON n.AGENTE_TAR = c.agent AND n.AnoRef IN (c.ano, c.ano - 1)
  GROUP BY c.request_id, c.pos, c.agent
)
SELECT y.request_id, y.pos, y.agent AS idAgente, y.Y AS chosen_year,
       count(n.AGENTE_TAR) AS year_rows,
       count(n.AGENTE_TAR) FILTER (WHERE {X.NETWORK_CONDITIONS_SQL}) AS matching
FROM y LEFT JOIN network_tariffs n ON n.AGENTE_TAR = y.agent AND n.AnoRef = y.Y
GROUP BY y.request_id, y.pos, y.agent, y.Y
"""


def b1_events_dropped(tariff_events: DataFrame, scope: RequestScope) -> DataFrame:
    """Per request, agents whose latest acts in the request year and the year
    before include no ordinary one, so the current B1 extract skips them."""
    events = tariff_events.where(requested_years(scope, "DataVigencia", back=1))
    latest = X.current_events(events, scope.requests, scope.n_requests)
    return (latest.groupBy("request_id", "Empresa")
            .agg(F.max("DataVigencia").alias("DataVigencia"),
                 F.count(F.lit(1)).alias("acts"),
                 F.count(F.when(C.is_ordinary_event(), 1)).alias("_ordinary"))
            .where(F.col("_ordinary") == 0).drop("_ordinary"))


B1_EVENTS_DROPPED_SQL = """
WITH req AS (
  SELECT DISTINCT request_id, ano FROM review_requests
  WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12
),
win AS (
  SELECT r.request_id, e.Empresa, max(e.DataVigencia) AS latest
  FROM req r JOIN tariff_events e ON year(e.DataVigencia) IN (r.ano, r.ano - 1)
  GROUP BY r.request_id, e.Empresa
)
SELECT w.request_id, w.Empresa, w.latest AS DataVigencia, count(*) AS acts
FROM win w JOIN tariff_events e ON e.Empresa = w.Empresa AND e.DataVigencia = w.latest
GROUP BY w.request_id, w.Empresa, w.latest
HAVING count(*) FILTER (WHERE e.TipoEvento IS NULL
                        OR lower(rtrim(e.TipoEvento, ' ')) = 'ordinário') = 0
"""


def latest_version_facts(tariff_facts: DataFrame, upload_log: DataFrame,
                         scope: RequestScope) -> DataFrame:
    """company_facts limited to each review's latest non-draft upload time,
    so every listed agent shows one consistent set of figures. Facts of a
    review without such a time are dropped; drafts made at that time stay."""
    facts = X._company_facts(tariff_facts, scope, [F.col("dataRevrea").alias("_date")])
    times = (prune_years(upload_log, scope)
             .where(requested_months(scope, "dataRevrea") & C.sets_latest())
             .groupBy(F.col("idagente").alias("_a"), F.col("dataRevrea").alias("_d"))
             .agg(F.max("DatadeRegistro").alias("_t")))
    cond = ((facts["IdAgente"] == times["_a"]) & (facts["_date"] == times["_d"])
            & (facts["DatadeRegistro"] == times["_t"]))
    return facts.join(times, cond, "left_semi").drop("_date")


LATEST_VERSION_FACTS_SQL = X.COMPANY_FACTS_SQL.replace(
    "\nWHERE f.", """
JOIN (
  SELECT idagente, dataRevrea, max(DatadeRegistro) AS T FROM upload_log
  WHERE versao < 100 AND DatadeRegistro IS NOT NULL GROUP BY idagente, dataRevrea
) t ON t.idagente = f.IdAgente AND t.dataRevrea = f.dataRevrea AND t.T = f.DatadeRegistro
WHERE f.""", 1)


def agent_review_status(sources: dict[str, DataFrame], scope: RequestScope) -> DataFrame:
    """One status line per listed cell with its row count in every extract.

    Counts are taken from per-agent-and-period aggregates of the sources
    joined to the cells, which gives the same numbers as counting the
    extracts' rows without producing them.
    """
    cells = scope.cells.select("request_id", "pos", "idAgente", "ano", "mes")

    facts = (prune_years(sources["tariff_facts"], scope)
             .where(requested_months(scope, "dataRevrea")
                    & (C.general_profile() | C.financial_profile()))
             .groupBy(F.col("IdAgente").alias("_a"), F.year("dataRevrea").alias("_y"),
                      F.month("dataRevrea").alias("_m"))
             .agg(F.count(F.when(C.general_profile(), 1)).alias("facts"),
                  F.count(F.when(C.financial_profile(), 1)).alias("financial")))

    uploads = prune_years(sources["upload_log"], scope).where(
        requested_years(scope, "dataRevrea"))
    versions = (X.latest_uploads(uploads)
                .groupBy(F.col("idagente").alias("_a"), F.year("dataRevrea").alias("_y"))
                .agg(F.count(F.lit(1)).alias("versions")))

    prior = (sources["applied_tariffs"]
             .where(requested_years(scope, "AnoRef", shift=-1, is_date=False)
                    & C.residential_b1_applied())
             .groupBy(F.col("IdAgente").alias("_a"), (F.col("AnoRef") + 1).alias("_y"))
             .agg(F.count(F.lit(1)).alias("b1_prior")))

    petitions = (prune_years(sources["petitions"], scope)
                 .where(requested_years(scope, "DataRevRea"))
                 .groupBy(F.col("idAgente").alias("_a"), F.year("DataRevRea").alias("_y"))
                 .agg(F.count(F.lit(1)).alias("petitions")))

    network = (X.chosen_network_years(sources["network_tariffs"], scope)
               .select(F.col("request_id").alias("_r"), F.col("pos").alias("_p"),
                       F.col("matching").alias("network")))

    current = (X.current_b1_tariffs(sources["tariff_facts"], sources["tariff_events"], scope)
               .groupBy(F.col("request_id").alias("_r"), F.col("IdAgente").alias("_a"))
               .agg(F.count(F.lit(1)).alias("b1_current")))

    out = cells
    out = out.join(facts, (out["idAgente"] == facts["_a"]) & (out["ano"] == facts["_y"])
                   & (out["mes"] == facts["_m"]), "left").drop("_a", "_y", "_m")
    out = out.join(versions, (out["idAgente"] == versions["_a"])
                   & (out["ano"] == versions["_y"]), "left").drop("_a", "_y")
    out = out.join(prior, (out["idAgente"] == prior["_a"]) & (out["ano"] == prior["_y"]),
                   "left").drop("_a", "_y")
    out = out.join(petitions, (out["idAgente"] == petitions["_a"])
                   & (out["ano"] == petitions["_y"]), "left").drop("_a", "_y")
    out = out.join(network, (out["request_id"] == network["_r"]) & (out["pos"] == network["_p"]),
                   "left").drop("_r", "_p")
    out = out.join(current, (out["request_id"] == current["_r"])
                   & (out["idAgente"] == current["_a"]), "left").drop("_r", "_a")
    counts = ("facts", "versions", "financial", "b1_current", "b1_prior", "petitions", "network")
    return out.select("request_id", "pos", "idAgente",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def _strip_order(sql: str) -> str:
    return sql.replace("ORDER BY request_id, sigla NULLS FIRST", "")


AGENT_REVIEW_STATUS_SQL = f"""
WITH {_CELLS_SQL.strip()},
cf AS ({X.COMPANY_FACTS_SQL}),
lv AS ({X.LATEST_VERSIONS_SQL}),
fi AS ({X.FINANCIAL_ITEMS_SQL}),
cb AS ({_strip_order(X.CURRENT_B1_TARIFFS_SQL)}),
pb AS ({X.PRIOR_B1_TARIFFS_SQL}),
cp AS ({X.COMPANY_PETITIONS_SQL}),
cn AS ({X.CURRENT_NETWORK_TARIFFS_SQL})
SELECT c.request_id, c.pos, c.agent AS idAgente,
  (SELECT count(*) FROM cf WHERE cf.request_id = c.request_id AND cf.pos = c.pos) AS facts,
  (SELECT count(*) FROM lv WHERE lv.request_id = c.request_id AND lv.pos = c.pos) AS versions,
  (SELECT count(*) FROM fi WHERE fi.request_id = c.request_id AND fi.pos = c.pos) AS financial,
  (SELECT count(*) FROM cb WHERE cb.request_id = c.request_id AND cb.IdAgente = c.agent) AS b1_current,
  (SELECT count(*) FROM pb WHERE pb.request_id = c.request_id AND pb.pos = c.pos) AS b1_prior,
  (SELECT count(*) FROM cp WHERE cp.request_id = c.request_id AND cp.pos = c.pos) AS petitions,
  (SELECT count(*) FROM cn WHERE cn.request_id = c.request_id AND cn.pos = c.pos) AS network
FROM cells c
"""
