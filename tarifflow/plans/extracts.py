"""The seven report extracts, for any number of cover sheets in one job.

Each extract joins the cleaned cover-sheet cells (see
:mod:`tarifflow.sources.requests`) with one source table. The join replaces a
query per listed agent: an agent listed twice is joined twice, so its rows
appear twice, as on the sheet. The cell table is broadcast when its checked
size allows; the period of all requests is pushed into the scan as a literal
date or year range.

Output columns start with ``request_id`` (and ``pos`` for per-cell extracts),
followed by the extract's own columns in report order.

Each extract is also stated in SQL (the ``*_SQL``
constants, written for DuckDB over the same tables). They state the same
result with a grouped maximum joined back where the Spark plan differs, and
serve as independent checks in the tests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.functions import columns as C
from tarifflow.functions.periods import prune_years, requested_months, requested_years
from tarifflow.operators.joins import join_cells, latest_per_group, maybe_broadcast
from tarifflow.operators.ordinals import with_ordinal
from tarifflow.sources.requests import RequestScope
from tarifflow.sources.schemas import CODE_COLUMNS

FACT_COLUMNS = ("sigla", "Ano", "IdAgente", "idSREAg", *CODE_COLUMNS, "valor",
                "DatadeRegistro")


def _cells(scope: RequestScope, *cols) -> DataFrame:
    return scope.cells.select(*cols)


def _join_cells(rows: DataFrame, cells: DataFrame, scope: RequestScope, pairs) -> DataFrame:
    """Join source rows with cover-sheet cells on ``pairs`` of (row column,
    cell column): broadcast when the cells are few, salted shuffle beyond."""
    def condition(big, small):
        out = None
        for a, b in pairs:
            c = big[a] == small[b]
            out = c if out is None else out & c
        return out
    return join_cells(rows, cells, condition, scope.n_cells)


# ---------------------------------------------------------------------------
# Fact extracts


def _facts_for_cells(tariff_facts: DataFrame, scope: RequestScope,
                     profile: Column) -> DataFrame:
    facts = (prune_years(tariff_facts, scope)
             .where(requested_months(scope, "dataRevrea") & profile)
             .withColumn("Ano", F.year("dataRevrea"))
             .withColumn("_mes", F.month("dataRevrea")))
    cells = _cells(scope, "request_id", "pos", F.col("idAgente").alias("_agent"),
                   F.col("ano").alias("_ano"), F.col("mes").alias("_mes_req"))
    return _join_cells(facts, cells, scope,
                       [("IdAgente", "_agent"), ("Ano", "_ano"), ("_mes", "_mes_req")])


def listed_facts(tariff_facts: DataFrame, scope: RequestScope) -> DataFrame:
    """The facts of the agents and months that the cells ask for, each once, dealt by
    year. An extract made from them repeats them for every cell without a shuffle, as
    long as the cells are broadcast."""
    listed = scope.cells.select(F.col("idAgente").alias("_agent"), F.col("ano").alias("_ano"),
                                F.col("mes").alias("_mes")).distinct()
    asked = ((F.col("IdAgente") == F.col("_agent")) & (F.year("dataRevrea") == F.col("_ano"))
             & (F.month("dataRevrea") == F.col("_mes")))
    return (tariff_facts.join(maybe_broadcast(listed, scope.n_cells), asked, "left_semi")
            .withColumn("_year", F.year("dataRevrea")).hint("rebalance", F.col("_year")))


def _company_facts(tariff_facts: DataFrame, scope: RequestScope, extra=()) -> DataFrame:
    joined = _facts_for_cells(tariff_facts, scope, C.general_profile())
    out = [F.col(c) for c in FACT_COLUMNS]
    out[FACT_COLUMNS.index("id_UC")] = C.recode_uc("id_UC").alias("id_UC")
    return joined.select("request_id", "pos", *out, *extra)


def company_facts(tariff_facts: DataFrame, scope: RequestScope) -> DataFrame:
    """Coded facts of each listed agent for the requested review year and
    month that pass the general code profile; afterwards three consumer-unit
    codes are renumbered (the filter sees the stored codes)."""
    return _company_facts(tariff_facts, scope)


def financial_items(tariff_facts: DataFrame, scope: RequestScope) -> DataFrame:
    """Financial facts of each listed agent for the requested review year and
    month, by the financial code profile, codes as stored. Every row is also
    a company_facts row."""
    joined = _facts_for_cells(tariff_facts, scope, C.financial_profile())
    return joined.select("request_id", "pos", *FACT_COLUMNS)


_LISTED_CELLS_SQL = """
cells AS (
  SELECT request_id, pos, ano, mes, CAST(trunc(idAgente) AS INTEGER) AS agent
  FROM review_requests
  WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12
    AND idAgente IS NOT NULL AND NOT isnan(idAgente)
)"""


def _profile_sql(profile) -> str:
    return " AND ".join(
        f"f.{c} IN ({', '.join(str(v) for v in vals)})" for c, vals in profile.items())


def _facts_sql(profile, uc_expr: str) -> str:
    cols = ", ".join(
        uc_expr if c == "id_UC" else f"f.{c}" for c in CODE_COLUMNS)
    return f"""
WITH {_LISTED_CELLS_SQL}
SELECT c.request_id, c.pos, f.sigla, CAST(year(f.dataRevrea) AS INTEGER) AS Ano,
       f.IdAgente, f.idSREAg, {cols}, f.valor, f.DatadeRegistro
FROM cells c JOIN tariff_facts f
  ON f.IdAgente = c.agent AND year(f.dataRevrea) = c.ano AND month(f.dataRevrea) = c.mes
WHERE {{profile}}
"""


def _uc_case() -> str:
    from tarifflow.functions.profiles import UC_RECODE
    whens = " ".join(f"WHEN {k} THEN {v}" for k, v in UC_RECODE.items())
    return f"CAST(CASE f.id_UC {whens} ELSE f.id_UC END AS INTEGER) AS id_UC"


def _company_facts_sql() -> str:
    from tarifflow.functions.profiles import GENERAL_PROFILE
    return _facts_sql(GENERAL_PROFILE, _uc_case()).replace(
        "{profile}", _profile_sql(GENERAL_PROFILE))


def _financial_items_sql() -> str:
    from tarifflow.functions.profiles import FINANCIAL_PROFILE
    return _facts_sql(FINANCIAL_PROFILE, "f.id_UC").replace(
        "{profile}", _profile_sql(FINANCIAL_PROFILE))


COMPANY_FACTS_SQL = _company_facts_sql()
FINANCIAL_ITEMS_SQL = _financial_items_sql()


# ---------------------------------------------------------------------------
# Upload versions


def latest_uploads(upload_log: DataFrame) -> DataFrame:
    """Per agent and review date, the uploads made at the latest non-draft
    upload time, whatever their own version (drafts at that time included).
    Reviews with only drafts give nothing."""
    return latest_per_group(upload_log, ["idagente", "dataRevrea"],
                            "DatadeRegistro", C.sets_latest())


def latest_versions(upload_log: DataFrame, scope: RequestScope) -> DataFrame:
    """For each listed agent and each of its review dates in the requested
    year, the uploads made at the latest non-draft upload time."""
    uploads = prune_years(upload_log, scope).where(requested_years(scope, "dataRevrea"))
    latest = latest_uploads(uploads).withColumn("_ano", F.year("dataRevrea"))
    cells = _cells(scope, "request_id", "pos", F.col("idAgente").alias("_agent"),
                   F.col("ano").alias("_ano_req"))
    joined = _join_cells(latest, cells, scope, [("idagente", "_agent"), ("_ano", "_ano_req")])
    return joined.select(
        "request_id", "pos", "idagente", "versao", "DatadeRegistro")


LATEST_UPLOADS_ALL_SQL = """
WITH t AS (
  SELECT idagente, dataRevrea, max(DatadeRegistro) AS T
  FROM upload_log
  WHERE versao < 100 AND DatadeRegistro IS NOT NULL
  GROUP BY idagente, dataRevrea
)
SELECT u.idComentario, u.idagente, u.dataRevrea, u.versao, u.DatadeRegistro
FROM upload_log u JOIN t
  ON u.idagente = t.idagente AND u.dataRevrea = t.dataRevrea AND u.DatadeRegistro = t.T
"""

LATEST_VERSIONS_SQL = f"""
WITH {_LISTED_CELLS_SQL},
t AS (
  SELECT idagente, dataRevrea, max(DatadeRegistro) AS T
  FROM upload_log
  WHERE versao < 100 AND DatadeRegistro IS NOT NULL
  GROUP BY idagente, dataRevrea
)
SELECT c.request_id, c.pos, u.idagente, u.versao, u.DatadeRegistro
FROM cells c
JOIN upload_log u ON u.idagente = c.agent AND year(u.dataRevrea) = c.ano
JOIN t ON u.idagente = t.idagente AND u.dataRevrea = t.dataRevrea AND u.DatadeRegistro = t.T
"""


# ---------------------------------------------------------------------------
# Residential B1 tariffs


def events_at_latest_date(tariff_events: DataFrame, years: DataFrame,
                          n_years: int) -> DataFrame:
    """Per year ``ano`` of ``years`` and agent: the tariff acts on the
    agent's latest effective date within ``ano`` and the year before (ties
    kept), with ``ano`` attached. The choice depends only on the year, so it
    is made once per year, however many cover sheets ask for it."""
    windows = maybe_broadcast(
        years.select("ano", F.explode(F.array(F.col("ano"), F.col("ano") - 1)).alias("_yr")),
        2 * n_years)
    events = tariff_events.withColumn("_ev_year", F.year("DataVigencia"))
    windowed = (events.join(windows, events["_ev_year"] == windows["_yr"], "inner")
                .drop("_yr", "_ev_year"))
    return latest_per_group(windowed, ["ano", "Empresa"], "DataVigencia")


def current_events(tariff_events: DataFrame, requests: DataFrame,
                   n_requests: int) -> DataFrame:
    """Per request and agent, the tariff acts on the agent's latest effective
    date within the request year and the year before (ties kept), with
    ``request_id`` and ``ano`` attached."""
    years = requests.select("ano").distinct()
    chosen = events_at_latest_date(tariff_events, years, n_requests)
    req = maybe_broadcast(requests.select("request_id", F.col("ano").alias("_ano")), n_requests)
    return chosen.join(req, chosen["ano"] == req["_ano"], "inner").drop("_ano")


def current_b1_tariffs(tariff_facts: DataFrame, tariff_events: DataFrame,
                       scope: RequestScope,
                       collation: str = C.REPORT_COLLATION) -> DataFrame:
    """Residential B1 tariff facts of every agent at its latest ordinary
    tariff act of the request year or the year before, labelled with the act.

    The latest act is chosen first and its type tested afterwards: an agent
    whose latest act is not ordinary gets nothing, with no fallback to an
    earlier act. Rows are distinct per request, sorted by ``sigla``. Acts,
    facts and the distinct rows are computed once per requested year; the
    cover sheets are attached last. ``collation`` decides how the act type
    is compared with ``Ordinário`` (by default ignoring case and trailing
    spaces; ``UNICODE_CI_AI_RTRIM`` would also ignore accents).
    """
    years = scope.requests.select("ano").distinct()
    events = (events_at_latest_date(
        prune_years(tariff_events, scope, back=1)
        .where(requested_years(scope, "DataVigencia", back=1)), years,
        scope.n_requests)
        .where(C.is_ordinary_event(collation=collation))
        .select(F.col("ano").alias("_req_ano"), F.col("Empresa").alias("_agent"),
                F.col("DataVigencia").alias("_date"),
                C.resolution_label().alias("Resolucao")))
    facts = (prune_years(tariff_facts, scope, back=1)
             .where(requested_years(scope, "dataRevrea", back=1) & C.b1_profile()
                    & C.sreag_reported())
             .select("sigla", "dataRevrea", "IdAgente", "idSREAg", "valor"))
    cond = (facts["IdAgente"] == events["_agent"]) & (facts["dataRevrea"] == events["_date"])
    per_year = (facts.join(events, cond, "inner")
                .select("_req_ano", "sigla", F.year("dataRevrea").alias("Ano"),
                        "IdAgente", "idSREAg", "valor", "Resolucao")
                .distinct())
    req = maybe_broadcast(scope.requests.select("request_id", F.col("ano").alias("_ano")),
                          scope.n_requests)
    rows = per_year.join(req, per_year["_req_ano"] == req["_ano"], "inner").select(
        "request_id", "sigla", "Ano", "IdAgente", "idSREAg", "valor", "Resolucao")
    return rows.orderBy(F.col("request_id").asc(), F.col("sigla").asc_nulls_first(),
                        "Ano", "IdAgente", "idSREAg", "valor", "Resolucao")


def _ordinary_sql(col: str) -> str:
    return f"({col} IS NULL OR lower(rtrim({col}, ' ')) = 'ordinário')"


def _label_sql() -> str:
    return ("'REH ' || coalesce(CAST(e.NumAto AS VARCHAR), '') || '/' || "
            "coalesce(right(e.reh, 4), '')")


_B1_CODES_SQL = " AND ".join(
    f"f.{c} = {v}" for c, v in zip(
        CODE_COLUMNS, (7, 99, 130, 999999, 999, 99, 999, 9, 99, 9, 5, 99999)))

CURRENT_B1_TARIFFS_SQL = f"""
WITH req AS (
  SELECT DISTINCT request_id, ano FROM review_requests
  WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12
),
win AS (
  SELECT r.request_id, e.Empresa, max(e.DataVigencia) AS latest
  FROM req r JOIN tariff_events e ON year(e.DataVigencia) IN (r.ano, r.ano - 1)
  GROUP BY r.request_id, e.Empresa
),
ev AS (
  SELECT w.request_id, e.*
  FROM win w JOIN tariff_events e ON e.Empresa = w.Empresa AND e.DataVigencia = w.latest
  WHERE {_ordinary_sql('e.TipoEvento')}
)
SELECT DISTINCT e.request_id, f.sigla, CAST(year(f.dataRevrea) AS INTEGER) AS Ano,
       f.IdAgente, f.idSREAg, f.valor, {_label_sql()} AS Resolucao
FROM ev e JOIN tariff_facts f ON f.IdAgente = e.Empresa AND f.dataRevrea = e.DataVigencia
WHERE (f.idSREAg = 220 OR f.idSREAg < 200) AND {_B1_CODES_SQL}
ORDER BY request_id, sigla NULLS FIRST
"""


def prior_b1_tariffs(applied_tariffs: DataFrame, scope: RequestScope,
                     collation: str = C.REPORT_COLLATION) -> DataFrame:
    """Applied conventional residential B1 tariffs (network and energy) of
    each listed agent for the year before the request year. Texts are
    compared under ``collation`` (by default ignoring case and trailing
    spaces) and returned as stored."""
    tariffs = applied_tariffs.where(
        requested_years(scope, "AnoRef", shift=-1, is_date=False)
        & C.residential_b1_applied(collation))
    cells = _cells(scope, "request_id", "pos", F.col("idAgente").alias("_agent"),
                   (F.col("ano") - 1).alias("_prior"))
    joined = _join_cells(tariffs, cells, scope, [("IdAgente", "_agent"), ("AnoRef", "_prior")])
    return joined.select(
        "request_id", "pos", "IdAgente", "AnoRef", "BaseTarifaria", "SUBGRUPO",
        "TUSD", "TE")


def _text_sql(col: str, value: str) -> str:
    return f"lower(rtrim({col}, ' ')) = '{value.lower()}'"


_RESIDENTIAL_B1_SQL = " AND ".join(
    _text_sql(f"t.{c}", v) for c, v in {
        "BaseTarifaria": "Tarifa de Aplicação", "SUBGRUPO": "b1",
        "modalidade": "convencional", "classe": "residencial",
        "SUBCLASSE": "residencial", "detalhe": "não se aplica"}.items())

PRIOR_B1_TARIFFS_SQL = f"""
WITH {_LISTED_CELLS_SQL}
SELECT c.request_id, c.pos, t.IdAgente, t.AnoRef, t.BaseTarifaria, t.SUBGRUPO, t.TUSD, t.TE
FROM cells c JOIN applied_tariffs t ON t.IdAgente = c.agent AND t.AnoRef = c.ano - 1
WHERE t.evento = 0 AND {_RESIDENTIAL_B1_SQL}
"""


# ---------------------------------------------------------------------------
# Petitions


def company_petitions(petitions: DataFrame, scope: RequestScope) -> DataFrame:
    """Petition letters of each listed agent whose review date falls in the
    request year."""
    pet = (prune_years(petitions, scope).where(requested_years(scope, "DataRevRea"))
           .withColumn("Ano", F.year("DataRevRea")))
    cells = _cells(scope, "request_id", "pos", F.col("idAgente").alias("_agent"),
                   F.col("ano").alias("_ano"))
    joined = _join_cells(pet, cells, scope, [("idAgente", "_agent"), ("Ano", "_ano")])
    return joined.select(
        "request_id", "pos", "Ano", "idAgente", "carta", "TipoProcesso")


COMPANY_PETITIONS_SQL = f"""
WITH {_LISTED_CELLS_SQL}
SELECT c.request_id, c.pos, CAST(year(p.DataRevRea) AS INTEGER) AS Ano, p.idAgente,
       p.carta, p.TipoProcesso
FROM cells c JOIN petitions p ON p.idAgente = c.agent AND year(p.DataRevRea) = c.ano
"""


# ---------------------------------------------------------------------------
# Network-use tariffs


def network_year_rows(network_tariffs: DataFrame) -> DataFrame:
    """Per agent and year: how many network-tariff rows exist and how many
    meet the residential code conditions. One small row per agent-year,
    combined map-side."""
    return network_tariffs.groupBy("AGENTE_TAR", "AnoRef").agg(
        F.count(F.lit(1)).alias("year_rows"),
        F.count(F.when(C.network_conditions(), 1)).alias("matching"))


def chosen_network_years(network_tariffs: DataFrame, scope: RequestScope) -> DataFrame:
    """Per cell: the later of the request year and the year before that has
    any network-tariff row of the agent (``chosen_year``, null if neither),
    with that year's row count and matching-row count."""
    years = network_year_rows(
        network_tariffs.where(requested_years(scope, "AnoRef", back=1, is_date=False)))
    cells = scope.cells.select("request_id", "pos", "idAgente",
                               F.explode(F.array(F.col("ano"), F.col("ano") - 1)).alias("_yr"))
    cond = (years["AGENTE_TAR"] == cells["idAgente"]) & (years["AnoRef"] == cells["_yr"])
    found = (cells.join(years, cond, "left")
             .groupBy("request_id", "pos", "idAgente")
             .agg(F.max_by(F.struct("AnoRef", "year_rows", "matching"),
                           F.col("AnoRef")).alias("_y")))
    return found.select("request_id", "pos", "idAgente",
                        F.col("_y.AnoRef").alias("chosen_year"),
                        F.coalesce(F.col("_y.year_rows"), F.lit(0)).alias("year_rows"),
                        F.coalesce(F.col("_y.matching"), F.lit(0)).alias("matching"))


def current_network_tariffs(network_tariffs: DataFrame, scope: RequestScope) -> DataFrame:
    """Network-use tariffs of each listed agent for the later of the request
    year and the year before that has any rows, by the residential code
    conditions. The year is chosen before the conditions are tested: if it
    has rows but none pass, the cell gets nothing. Agents are matched on
    ``AGENTE_TAR``; ``IdAgente`` is an id in another register."""
    chosen = (chosen_network_years(network_tariffs, scope)
              .where(F.col("matching") > 0)
              .select("request_id", "pos", F.col("idAgente").alias("_agent"),
                      F.col("chosen_year").alias("_year")))
    rows = network_tariffs.where(
        requested_years(scope, "AnoRef", back=1, is_date=False) & C.network_conditions())
    joined = _join_cells(rows, chosen, scope, [("AGENTE_TAR", "_agent"), ("AnoRef", "_year")])
    return joined.select(
        "request_id", "pos", "AGENTE_TAR", "SAMP_POSTO_TARIFARIO", "SAMP_SUBGRUPO",
        "AnoRef", "IdAgente", F.col("Nao_se_aplica").alias("Tarifa"))


NETWORK_CONDITIONS_SQL = ("n.CodTar LIKE '%050100101%' AND n.SAMP_POSTO_TARIFARIO IN (1, 2, 4) "
                          "AND n.SAMP_UNIDADE_PRIMARIA IN (2, 3) AND n.SAMP_UNIDADE_SECUNDARIA = 2 "
                          "AND n.SAMP_UNIDADE_TERCIARIA IN (2, 3) AND n.SAMP_BASE_TARIFA = 5")

CURRENT_NETWORK_TARIFFS_SQL = f"""
WITH {_LISTED_CELLS_SQL},
y AS (
  SELECT c.request_id, c.pos, c.agent, max(n.AnoRef) AS Y
  FROM cells c JOIN network_tariffs n
    ON n.AGENTE_TAR = c.agent AND n.AnoRef IN (c.ano, c.ano - 1)
  GROUP BY c.request_id, c.pos, c.agent
)
SELECT y.request_id, y.pos, n.AGENTE_TAR, n.SAMP_POSTO_TARIFARIO, n.SAMP_SUBGRUPO,
       n.AnoRef, n.IdAgente, n.Nao_se_aplica AS Tarifa
FROM y JOIN network_tariffs n ON n.AGENTE_TAR = y.agent AND n.AnoRef = y.Y
WHERE {NETWORK_CONDITIONS_SQL}
"""


def b1_tariff_comparison(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Side by side, per request and agent, current B1 tariff facts and the
    applied B1 tariffs of the prior year: one row per pair of a
    current_b1_tariffs row and a prior_b1_tariffs row of the same request
    and agent (``pos`` from the prior row)."""
    cur = current.select(F.col("request_id").alias("_rid"), F.col("IdAgente").alias("_agent"),
                         "sigla", "valor", "Resolucao")
    cond = (prior["request_id"] == cur["_rid"]) & (prior["IdAgente"] == cur["_agent"])
    return prior.join(cur, cond, "inner").select(
        "request_id", "pos", "IdAgente", "sigla", "valor", "Resolucao", "AnoRef",
        "TUSD", "TE")


B1_TARIFF_COMPARISON_SQL = f"""
WITH cur AS ({CURRENT_B1_TARIFFS_SQL.replace('ORDER BY request_id, sigla NULLS FIRST', '')}),
pri AS ({PRIOR_B1_TARIFFS_SQL.replace('WITH ', 'WITH ', 1)})
SELECT p.request_id, p.pos, p.IdAgente, c.sigla, c.valor, c.Resolucao, p.AnoRef, p.TUSD, p.TE
FROM pri p JOIN cur c ON c.request_id = p.request_id AND c.IdAgente = p.IdAgente
"""


# ---------------------------------------------------------------------------
# Row index of the exported company facts


def _with_row_index(extract: Callable[[RequestScope], DataFrame], scope: RequestScope,
                    columns: Sequence[str]) -> DataFrame:
    """A per-cell extract with ``ordinal``, the row's 0-based position within its request,
    sorted by ``pos`` and then by ``columns``.

    Cells that ask for the same agent and month have the same rows. These are sorted and
    numbered for the first such cell only. The others take them over, moved by the number
    of rows that their request has in earlier cells, so the sort does not grow with the
    number of cover sheets.
    """
    cell = F.struct("request_id", "pos")
    cells = scope.cells.groupBy("request_id", "pos").agg(
        F.sort_array(F.collect_list(F.struct("ano", "mes", "idAgente"))).alias("_asked"))
    first = cells.groupBy("_asked").agg(F.min(cell).alias("_like"))
    asking = scope.cells.withColumn("_cell", cell).join(
        first.select(F.col("_like").alias("_cell")), "_cell", "left_semi").drop("_cell")
    rows = extract(replace(scope, cells=asking)).withColumn("_like", cell)
    numbered = with_ordinal(rows, "_like", columns).drop("request_id", "pos")

    earlier = Window.partitionBy("request_id").orderBy(F.col("pos").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("_like").agg(F.count(F.lit(1)).alias("_n"))
    cells = cells.join(first, "_asked").join(sizes, "_like").select(
        "_like", "request_id", "pos", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return numbered.join(maybe_broadcast(cells, scope.n_cells), "_like").select(
        "request_id", (F.col("ordinal") + F.col("_before")).alias("ordinal"), "pos", *columns)


def company_facts_ordinals(tariff_facts: DataFrame, scope: RequestScope) -> DataFrame:
    """company_facts with the 0-based row index exported beside it: the
    row's position within its request, sorted by cell position and then by
    the output columns in order. The agent in the first cell holds the
    lowest ordinals."""
    return _with_row_index(lambda asked: company_facts(tariff_facts, asked), scope, FACT_COLUMNS)


def latest_versions_ordinals(upload_log: DataFrame, scope: RequestScope) -> DataFrame:
    """latest_versions with its 0-based row index, numbered like that of
    company_facts."""
    return _with_row_index(lambda asked: latest_versions(upload_log, asked), scope,
                           ("idagente", "versao", "DatadeRegistro"))


LATEST_VERSIONS_ORDINALS_SQL = f"""
WITH lv AS ({LATEST_VERSIONS_SQL})
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY pos, idagente,
         versao ASC NULLS FIRST, DatadeRegistro) - 1 AS ordinal,
       pos, idagente, versao, DatadeRegistro
FROM lv
"""


COMPANY_FACTS_ORDINALS_SQL = f"""
WITH cf AS ({COMPANY_FACTS_SQL})
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY
         {', '.join(f'{c} ASC NULLS FIRST' for c in ('pos', *FACT_COLUMNS))}) - 1 AS ordinal,
       {', '.join(('pos', *FACT_COLUMNS))}
FROM cf
"""
