"""Monitoring views the review lead uses to follow the team's uploads.

All are aggregations over whole tables. They aggregate before any join, so a
hot agent or review is combined map-side into a few rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.functions import columns as C
from tarifflow.functions.profiles import B1_PROFILE, FINANCIAL_PROFILE, GENERAL_PROFILE
from tarifflow.sources.schemas import TARIFF_FACTS

FACT_STORED_COLUMNS = tuple(f.name for f in TARIFF_FACTS.fields)


def _profile_sql(profile, alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return " AND ".join(
        f"{p}{c} IN ({', '.join(str(v) for v in vals)})" for c, vals in profile.items())


# ---------------------------------------------------------------------------
# Uploads


def latest_upload_times(upload_log: DataFrame) -> DataFrame:
    """Latest non-draft upload time per agent and review date. Reviews with
    no non-draft upload that has a time are absent."""
    return (upload_log.where(C.sets_latest())
            .groupBy("idagente", "dataRevrea")
            .agg(F.max("DatadeRegistro").alias("DatadeRegistro")))


LATEST_UPLOAD_TIMES_SQL = """
SELECT idagente, dataRevrea, max(DatadeRegistro) AS DatadeRegistro
FROM upload_log WHERE versao < 100 AND DatadeRegistro IS NOT NULL
GROUP BY idagente, dataRevrea
"""


def draft_only_reviews(upload_log: DataFrame) -> DataFrame:
    """Reviews with uploads but none that may set the latest version (a
    non-draft version with a time): the latest-version extract returns
    nothing for them."""
    return (upload_log.groupBy("idagente", "dataRevrea")
            .agg(F.count(F.lit(1)).alias("uploads"),
                 F.count(F.when(C.is_draft(), 1)).alias("drafts"),
                 F.count(F.when(C.sets_latest(), 1)).alias("_final"))
            .where(F.col("_final") == 0).drop("_final"))


DRAFT_ONLY_REVIEWS_SQL = """
SELECT idagente, dataRevrea, count(*) AS uploads,
       count(*) FILTER (WHERE versao >= 100) AS drafts
FROM upload_log GROUP BY idagente, dataRevrea
HAVING count(*) FILTER (WHERE versao < 100 AND DatadeRegistro IS NOT NULL) = 0
"""


def analyst_activity(upload_log: DataFrame) -> DataFrame:
    """Per analyst login: uploads, drafts, distinct reviews worked on and the
    last upload time. Logins are compared as stored; a missing login is one
    group."""
    per_review = upload_log.groupBy("usuario", "idagente", "dataRevrea").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(C.is_draft(), 1)).alias("_d"),
        F.max("DatadeRegistro").alias("_t"))
    return per_review.groupBy("usuario").agg(
        F.sum("_n").alias("uploads"), F.sum("_d").alias("drafts"),
        F.count(F.lit(1)).alias("reviews"), F.max("_t").alias("last_upload"))


ANALYST_ACTIVITY_SQL = """
SELECT usuario, count(*) AS uploads, count(*) FILTER (WHERE versao >= 100) AS drafts,
       count(DISTINCT (idagente, dataRevrea)) AS reviews, max(DatadeRegistro) AS last_upload
FROM upload_log GROUP BY usuario
"""


def facts_without_upload(tariff_facts: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Fact rows whose upload (agent, review date, upload time) is missing
    from the upload log, counted per upload key. Facts are counted per key
    first, so the anti join sees one row per upload, not one per fact."""
    per_upload = (tariff_facts.groupBy("IdAgente", "dataRevrea", "DatadeRegistro")
                  .agg(F.count(F.lit(1)).alias("rows")))
    logged = (upload_log.where(F.col("DatadeRegistro").isNotNull())
              .select(F.col("idagente").alias("_a"), F.col("dataRevrea").alias("_d"),
                      F.col("DatadeRegistro").alias("_t"))
              .distinct())
    cond = ((per_upload["IdAgente"] == logged["_a"]) & (per_upload["dataRevrea"] == logged["_d"])
            & (per_upload["DatadeRegistro"] == logged["_t"]))
    return per_upload.join(logged, cond, "left_anti")


FACTS_WITHOUT_UPLOAD_SQL = """
SELECT f.IdAgente, f.dataRevrea, f.DatadeRegistro, count(*) AS rows
FROM tariff_facts f
WHERE NOT EXISTS (
  SELECT 1 FROM upload_log u
  WHERE u.idagente = f.IdAgente AND u.dataRevrea = f.dataRevrea
    AND u.DatadeRegistro = f.DatadeRegistro)
GROUP BY f.IdAgente, f.dataRevrea, f.DatadeRegistro
"""


# ---------------------------------------------------------------------------
# Fact table


def profile_coverage(tariff_facts: DataFrame) -> DataFrame:
    """Per agent and review date: fact rows, rows passing each code profile
    and distinct upload times.

    Counted per upload first (combined map-side), then per review, where
    each non-null upload time is one row: the distinct count needs no
    row-doubling rewrite."""
    per_upload = tariff_facts.groupBy("IdAgente", "dataRevrea", "DatadeRegistro").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(C.general_profile(), 1)).alias("_g"),
        F.count(F.when(C.financial_profile(), 1)).alias("_f"),
        F.count(F.when(C.b1_profile(), 1)).alias("_b"))
    return per_upload.groupBy("IdAgente", "dataRevrea").agg(
        F.sum("_n").alias("facts"), F.sum("_g").alias("general"),
        F.sum("_f").alias("financial"), F.sum("_b").alias("b1"),
        F.count("DatadeRegistro").alias("uploads"))


PROFILE_COVERAGE_SQL = f"""
SELECT IdAgente, dataRevrea, count(*) AS facts,
       count(*) FILTER (WHERE {_profile_sql(GENERAL_PROFILE)}) AS general,
       count(*) FILTER (WHERE {_profile_sql(FINANCIAL_PROFILE)}) AS financial,
       count(*) FILTER (WHERE {_profile_sql(B1_PROFILE)}) AS b1,
       count(DISTINCT DatadeRegistro) AS uploads
FROM tariff_facts GROUP BY IdAgente, dataRevrea
"""


def duplicate_fact_rows(tariff_facts: DataFrame) -> DataFrame:
    """Each distinct fact row that occurs more than once, with its number of
    copies. Nulls group together; text is compared exactly.

    Grouping by all columns would shuffle the whole fact table. Instead, the
    64-bit hashes of the rows are counted first (8 bytes per row, combined
    map-side), and only rows whose hash occurs more than once -- the
    repeats plus rare collisions -- are grouped by their full contents.
    """
    hashed = tariff_facts.withColumn("_h", F.xxhash64(*FACT_STORED_COLUMNS))
    repeated = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select("_h"))
    candidates = hashed.join(repeated, "_h", "left_semi")
    return (candidates.groupBy(*FACT_STORED_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


DUPLICATE_FACT_ROWS_SQL = f"""
SELECT {', '.join(FACT_STORED_COLUMNS)}, count(*) AS copies
FROM tariff_facts GROUP BY ALL HAVING count(*) >= 2
"""


def recode_uc_codes(tariff_facts: DataFrame) -> DataFrame:
    """Every fact row with three consumer-unit codes renumbered, all other
    values as stored."""
    return tariff_facts.select(*[
        C.recode_uc("id_UC").alias("id_UC") if c == "id_UC" else F.col(c)
        for c in FACT_STORED_COLUMNS])


RECODE_UC_CODES_SQL = f"""
SELECT {', '.join(
    'CAST(CASE id_UC WHEN 396 THEN 1000042 WHEN 69 THEN 1000041 '
    'WHEN 5216 THEN 1000040 ELSE id_UC END AS INTEGER) AS id_UC' if c == 'id_UC' else c
    for c in FACT_STORED_COLUMNS)}
FROM tariff_facts
"""


def facts_in_month(tariff_facts: DataFrame, year: int, month: int) -> DataFrame:
    """All fact rows of one calendar review month, all agents. Written as a
    date range so the filter reaches the Parquet scan."""
    from tarifflow.sources.tables import PART_YEAR
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    facts = tariff_facts
    if PART_YEAR in facts.columns:
        facts = facts.where(F.col(PART_YEAR) == year)
    return (facts.where((F.col("dataRevrea") >= start)
                        & (F.col("dataRevrea") < F.add_months(start, 1)))
            .select(*FACT_STORED_COLUMNS))


def facts_in_month_sql(year: int, month: int) -> str:
    return (f"SELECT * FROM tariff_facts WHERE year(dataRevrea) = {year} "
            f"AND month(dataRevrea) = {month}")


def profile_facts(tariff_facts: DataFrame, profile) -> DataFrame:
    """Fact rows whose codes all lie in the given profile, codes as stored."""
    return tariff_facts.where(C.in_profile(profile)).select(*FACT_STORED_COLUMNS)


def profile_facts_sql(profile) -> str:
    return f"SELECT * FROM tariff_facts WHERE {_profile_sql(profile)}"


GENERAL_PROFILE_FACTS_SQL = profile_facts_sql(GENERAL_PROFILE)
FINANCIAL_PROFILE_FACTS_SQL = profile_facts_sql(FINANCIAL_PROFILE)
B1_PROFILE_FACTS_SQL = profile_facts_sql(B1_PROFILE)


# ---------------------------------------------------------------------------
# Tariff acts


def event_resolution_labels(tariff_events: DataFrame) -> DataFrame:
    """The resolution label of every tariff act, as the report prints it."""
    return tariff_events.select("IdEvento", "Empresa", "DataVigencia",
                                C.resolution_label().alias("Resolucao"))


EVENT_RESOLUTION_LABELS_SQL = """
SELECT IdEvento, Empresa, DataVigencia,
       'REH ' || coalesce(CAST(NumAto AS VARCHAR), '') || '/' || coalesce(right(reh, 4), '') AS Resolucao
FROM tariff_events
"""


def latest_tariff_events(tariff_events: DataFrame) -> DataFrame:
    """Each agent's tariff acts on its latest effective date, ties kept."""
    from tarifflow.operators.joins import latest_per_group
    return latest_per_group(tariff_events, ["Empresa"], "DataVigencia").select(
        "IdEvento", "Empresa", "DataVigencia", "TipoEvento", "NumAto", "reh")


LATEST_TARIFF_EVENTS_SQL = """
SELECT e.IdEvento, e.Empresa, e.DataVigencia, e.TipoEvento, e.NumAto, e.reh
FROM tariff_events e JOIN (
  SELECT Empresa, max(DataVigencia) AS d FROM tariff_events GROUP BY Empresa
) m ON m.Empresa = e.Empresa AND m.d = e.DataVigencia
"""


def current_events_by_year(tariff_events: DataFrame) -> DataFrame:
    """For every year, each agent's acts on its latest effective date within
    that year and the year before, flagged ordinary or not.

    Years come from the events themselves: every year that holds an event or
    follows one. Each event belongs to two windows (its own year and the
    next), so the work is twice the event table.
    """
    from tarifflow.operators.joins import latest_per_group
    windows = tariff_events.withColumn(
        "ano", F.explode(F.array(F.year("DataVigencia"), F.year("DataVigencia") + 1)))
    latest = latest_per_group(windows, ["ano", "Empresa"], "DataVigencia")
    return latest.select("ano", "IdEvento", "Empresa", "DataVigencia", "TipoEvento",
                         C.is_ordinary_event().alias("ordinary"))


CURRENT_EVENTS_BY_YEAR_SQL = """
WITH years AS (
  SELECT DISTINCT y AS ano FROM (
    SELECT CAST(year(DataVigencia) AS INTEGER) AS y FROM tariff_events
    UNION ALL SELECT CAST(year(DataVigencia) AS INTEGER) + 1 FROM tariff_events)
),
win AS (
  SELECT y.ano, e.Empresa, max(e.DataVigencia) AS d
  FROM years y JOIN tariff_events e ON year(e.DataVigencia) IN (y.ano, y.ano - 1)
  GROUP BY y.ano, e.Empresa
)
SELECT w.ano, e.IdEvento, e.Empresa, e.DataVigencia, e.TipoEvento,
       (e.TipoEvento IS NULL OR lower(rtrim(e.TipoEvento, ' ')) = 'ordinário') AS ordinary
FROM win w JOIN tariff_events e ON e.Empresa = w.Empresa AND e.DataVigencia = w.d
"""


# ---------------------------------------------------------------------------
# Tariff histories


def residential_tariff_history(applied_tariffs: DataFrame) -> DataFrame:
    """Applied conventional residential B1 tariffs of every agent and year:
    the series behind the tariff charts of technical notes."""
    return applied_tariffs.where(C.residential_b1_applied()).select(
        "IdAgente", "AnoRef", "BaseTarifaria", "SUBGRUPO", "TUSD", "TE")


RESIDENTIAL_TARIFF_HISTORY_SQL = """
SELECT IdAgente, AnoRef, BaseTarifaria, SUBGRUPO, TUSD, TE FROM applied_tariffs
WHERE evento = 0
  AND lower(rtrim(BaseTarifaria, ' ')) = 'tarifa de aplicação'
  AND lower(rtrim(SUBGRUPO, ' ')) = 'b1'
  AND lower(rtrim(modalidade, ' ')) = 'convencional'
  AND lower(rtrim(classe, ' ')) = 'residencial'
  AND lower(rtrim(SUBCLASSE, ' ')) = 'residencial'
  AND lower(rtrim(detalhe, ' ')) = 'não se aplica'
"""


def network_tariff_history(network_tariffs: DataFrame) -> DataFrame:
    """Network-use tariffs of every agent and year that meet the residential
    code conditions, without choosing a year."""
    return network_tariffs.where(C.network_conditions()).select(
        "AGENTE_TAR", "SAMP_POSTO_TARIFARIO", "SAMP_SUBGRUPO", "AnoRef", "IdAgente",
        F.col("Nao_se_aplica").alias("Tarifa"))


NETWORK_TARIFF_HISTORY_SQL = """
SELECT AGENTE_TAR, SAMP_POSTO_TARIFARIO, SAMP_SUBGRUPO, AnoRef, IdAgente, Nao_se_aplica AS Tarifa
FROM network_tariffs n
WHERE n.CodTar LIKE '%050100101%' AND n.SAMP_POSTO_TARIFARIO IN (1, 2, 4)
  AND n.SAMP_UNIDADE_PRIMARIA IN (2, 3) AND n.SAMP_UNIDADE_SECUNDARIA = 2
  AND n.SAMP_UNIDADE_TERCIARIA IN (2, 3) AND n.SAMP_BASE_TARIFA = 5
"""


def latest_network_year(network_tariffs: DataFrame) -> DataFrame:
    """Each agent's latest network-tariff year and its number of rows.
    Rows are counted per agent-year map-side first; the choice of year then
    runs over one small row per agent-year."""
    per_year = network_tariffs.groupBy("AGENTE_TAR", "AnoRef").agg(
        F.count(F.lit(1)).alias("rows"))
    latest = per_year.groupBy("AGENTE_TAR").agg(
        F.max_by(F.struct("AnoRef", "rows"), F.col("AnoRef")).alias("_y"))
    return latest.select("AGENTE_TAR", F.col("_y.AnoRef").alias("AnoRef"),
                         F.col("_y.rows").alias("rows"))


LATEST_NETWORK_YEAR_SQL = """
SELECT n.AGENTE_TAR, n.AnoRef, count(*) AS rows
FROM network_tariffs n JOIN (
  SELECT AGENTE_TAR, max(AnoRef) AS y FROM network_tariffs GROUP BY AGENTE_TAR
) m ON m.AGENTE_TAR = n.AGENTE_TAR AND m.y = n.AnoRef
GROUP BY n.AGENTE_TAR, n.AnoRef
"""


def petitions_by_year(petitions: DataFrame) -> DataFrame:
    """Petition rows and distinct letters per agent and review year; rows
    without a review date form their agent's group with a null year."""
    per_letter = petitions.groupBy("idAgente", F.year("DataRevRea").alias("Ano"), "carta").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_letter.groupBy("idAgente", "Ano").agg(
        F.sum("_n").alias("petitions"), F.count("carta").alias("letters"))


PETITIONS_BY_YEAR_SQL = """
SELECT idAgente, CAST(year(DataRevRea) AS INTEGER) AS Ano, count(*) AS petitions,
       count(DISTINCT carta) AS letters
FROM petitions GROUP BY idAgente, year(DataRevRea)
"""


# ---------------------------------------------------------------------------
# Text spellings


# The filtered text columns whose stored spellings vary.
SPELLING_COLUMNS = (
    ("applied_tariffs", ("BaseTarifaria", "SUBGRUPO", "modalidade", "classe",
                         "SUBCLASSE", "detalhe")),
    ("tariff_events", ("TipoEvento",)),
)


def _spellings(df: DataFrame, table: str, cols: tuple[str, ...]) -> DataFrame:
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in cols
    ])).alias("_s")).select("_s.*")
    return (stacked.where(F.col("spelling").isNotNull())
            .groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table", F.lit(table)))


def text_spelling_variants(applied_tariffs: DataFrame, tariff_events: DataFrame) -> DataFrame:
    """Stored spellings that the report's text comparison treats as equal:
    per column and normal form (trailing spaces removed, lower-cased) with
    two or more distinct spellings, one row per spelling with its row count.

    Spellings are counted map-side first; the grouping by normal form then
    runs over one row per distinct spelling.
    """
    counted = _spellings(applied_tariffs, *SPELLING_COLUMNS[0]).unionByName(
        _spellings(tariff_events, *SPELLING_COLUMNS[1]))
    counted = counted.withColumn("normal", C.normal_text("spelling"))
    variants = (counted.groupBy(F.col("table").alias("_t"), F.col("column").alias("_c"),
                                F.col("normal").alias("_n"))
                .agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2))
    cond = ((counted["table"] == variants["_t"]) & (counted["column"] == variants["_c"])
            & (counted["normal"] == variants["_n"]))
    return counted.join(variants, cond, "left_semi").select(
        "table", "column", "normal", "spelling", "rows")


def _spelling_sql(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS \"table\", '{col}' AS \"column\", {col} AS spelling "
            f"FROM {table} WHERE {col} IS NOT NULL")


TEXT_SPELLING_VARIANTS_SQL = f"""
WITH s AS (
  {' UNION ALL '.join(_spelling_sql(t, c) for t, cols in SPELLING_COLUMNS for c in cols)}
),
c AS (
  SELECT "table", "column", lower(rtrim(spelling, ' ')) AS normal, spelling, count(*) AS rows
  FROM s GROUP BY ALL
)
SELECT c.* FROM c JOIN (
  SELECT "table", "column", normal FROM c GROUP BY ALL HAVING count(*) >= 2
) v ON v."table" = c."table" AND v."column" = c."column" AND v.normal = c.normal
"""


# ---------------------------------------------------------------------------
# Upload delays


def review_upload_delays(upload_log: DataFrame) -> DataFrame:
    """Per review (agent and review date): its uploads, the latest non-draft
    upload time and the last upload time of any version, each with the days
    elapsed since the review date. Reviews uploaded months or years late
    stand out by their delay; a review with only drafts has no final time."""
    return (upload_log.groupBy("idagente", "dataRevrea")
            .agg(F.count(F.lit(1)).alias("uploads"),
                 F.max(F.when(C.sets_latest(), F.col("DatadeRegistro"))).alias("final_upload"),
                 F.max("DatadeRegistro").alias("last_upload"))
            .select("idagente", "dataRevrea", "uploads", "final_upload",
                    F.datediff(F.to_date("final_upload"), "dataRevrea").alias("days_to_final"),
                    "last_upload",
                    F.datediff(F.to_date("last_upload"), "dataRevrea").alias("days_to_last")))


REVIEW_UPLOAD_DELAYS_SQL = """
SELECT idagente, dataRevrea, count(*) AS uploads,
       max(DatadeRegistro) FILTER (WHERE versao < 100 AND DatadeRegistro IS NOT NULL) AS final_upload,
       CAST(max(DatadeRegistro) FILTER (WHERE versao < 100 AND DatadeRegistro IS NOT NULL) AS DATE)
         - dataRevrea AS days_to_final,
       max(DatadeRegistro) AS last_upload,
       CAST(max(DatadeRegistro) AS DATE) - dataRevrea AS days_to_last
FROM upload_log GROUP BY idagente, dataRevrea
"""


def upload_fact_counts(upload_log: DataFrame, tariff_facts: DataFrame) -> DataFrame:
    """Every upload of the log with the number of fact rows it carried:
    facts of the same agent, review date and upload time (repeats counted).
    An upload without a time, or whose facts are missing, carries 0, so
    uploads that loaded nothing stand out. Facts are counted per upload key
    map-side first; the join sees one row per upload."""
    per_upload = (tariff_facts.where(F.col("DatadeRegistro").isNotNull())
                  .groupBy(F.col("IdAgente").alias("_a"), F.col("dataRevrea").alias("_d"),
                           F.col("DatadeRegistro").alias("_t"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    cond = ((upload_log["idagente"] == per_upload["_a"])
            & (upload_log["dataRevrea"] == per_upload["_d"])
            & (upload_log["DatadeRegistro"] == per_upload["_t"]))
    return upload_log.join(per_upload, cond, "left").select(
        "idComentario", "idagente", "dataRevrea", "versao", "DatadeRegistro",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("facts"))


UPLOAD_FACT_COUNTS_SQL = """
SELECT u.idComentario, u.idagente, u.dataRevrea, u.versao, u.DatadeRegistro,
       coalesce(f.n, 0) AS facts
FROM upload_log u LEFT JOIN (
  SELECT IdAgente, dataRevrea, DatadeRegistro, count(*) AS n
  FROM tariff_facts WHERE DatadeRegistro IS NOT NULL
  GROUP BY IdAgente, dataRevrea, DatadeRegistro
) f ON f.IdAgente = u.idagente AND f.dataRevrea = u.dataRevrea
   AND f.DatadeRegistro = u.DatadeRegistro
"""
