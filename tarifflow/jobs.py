"""Job entry points: each takes a session and the folder holding the source
tables and returns the job's result as a DataFrame.

The tables are read from ``{root}/{name}.parquet`` with declared schemas.
Jobs that write (the report run, snapshots, streams) return what they wrote,
read back. Given a ``work`` folder they keep output and progress there, and the
next run with it continues; otherwise they take a fresh folder below the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifflow.functions.profiles import B1_PROFILE, FINANCIAL_PROFILE, GENERAL_PROFILE
from tarifflow.plans import cover_sheets as S
from tarifflow.plans import extracts as X
from tarifflow.plans import figures as G
from tarifflow.plans import monitoring as M
from tarifflow.plans import report as R
from tarifflow.plans import reviews as V
from tarifflow.sources.schemas import SOURCE_SCHEMAS
from tarifflow.sources.requests import plan_requests
from tarifflow.sources.tables import read_table, table_path
from tarifflow.session import new_work_dir


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, name, table_path(root, name))


def _scope(spark: SparkSession, root: str):
    return plan_requests(_read(spark, root, "review_requests"))


def company_facts(spark: SparkSession, root: str) -> DataFrame:
    """Coded facts of each listed agent for the requested review month that pass
    the general code profile, three consumer-unit codes renumbered."""
    return X.company_facts(_read(spark, root, "tariff_facts"), _scope(spark, root))


def financial_items(spark: SparkSession, root: str) -> DataFrame:
    """Financial facts of each listed agent for the requested review month, by the
    financial code profile, codes as stored."""
    return X.financial_items(_read(spark, root, "tariff_facts"), _scope(spark, root))


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per listed agent and review date of the requested year, the uploads made at
    the latest non-draft upload time."""
    return X.latest_versions(_read(spark, root, "upload_log"), _scope(spark, root))


def current_b1_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """Residential B1 tariff facts of every agent at its latest ordinary tariff act
    of the request year or the year before, labelled with the act."""
    return X.current_b1_tariffs(_read(spark, root, "tariff_facts"),
                                _read(spark, root, "tariff_events"), _scope(spark, root))


def prior_b1_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """Applied conventional residential B1 tariffs of each listed agent for the
    year before the request year."""
    return X.prior_b1_tariffs(_read(spark, root, "applied_tariffs"), _scope(spark, root))


def company_petitions(spark: SparkSession, root: str) -> DataFrame:
    """Petition letters of each listed agent whose review date falls in the request
    year."""
    return X.company_petitions(_read(spark, root, "petitions"), _scope(spark, root))


def current_network_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """Residential network-use tariffs of each listed agent for the latest of the
    request year and the year before that has rows."""
    return X.current_network_tariffs(_read(spark, root, "network_tariffs"),
                                     _scope(spark, root))


def b1_tariff_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Current B1 tariff facts side by side with the applied B1 tariffs of the
    prior year, per request and agent."""
    scope = _scope(spark, root)
    current = X.current_b1_tariffs(_read(spark, root, "tariff_facts"),
                                   _read(spark, root, "tariff_events"), scope)
    prior = X.prior_b1_tariffs(_read(spark, root, "applied_tariffs"), scope)
    return X.b1_tariff_comparison(current, prior)


def latest_uploads_all(spark: SparkSession, root: str) -> DataFrame:
    """For every review, the uploads made at its latest non-draft upload time."""
    return X.latest_uploads(_read(spark, root, "upload_log")).select(
        "idComentario", "idagente", "dataRevrea", "versao", "DatadeRegistro")


# ---------------------------------------------------------------------------
# Monitoring views



def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: _read(spark, root, n) for n in SOURCE_SCHEMAS}


def latest_upload_times(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-draft upload time per agent and review date."""
    return M.latest_upload_times(_read(spark, root, "upload_log"))


def draft_only_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with uploads but no non-draft version, which the latest-version
    extract skips."""
    return M.draft_only_reviews(_read(spark, root, "upload_log"))


def analyst_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per analyst login: uploads, drafts, reviews worked on and the last upload
    time."""
    return M.analyst_activity(_read(spark, root, "upload_log"))


def facts_without_upload(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose upload is missing from the upload log, per agent, review
    date and upload time."""
    return M.facts_without_upload(_read(spark, root, "tariff_facts"),
                                  _read(spark, root, "upload_log"))


def profile_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per agent and review date: fact rows and how many pass each code profile."""
    return M.profile_coverage(_read(spark, root, "tariff_facts"))


def duplicate_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows loaded more than once, with their number of copies."""
    return M.duplicate_fact_rows(_read(spark, root, "tariff_facts"))


def recode_uc_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with the three consumer-unit codes renumbered."""
    return M.recode_uc_codes(_read(spark, root, "tariff_facts"))


# The review month the monthly slice shows by default.
DEFAULT_MONTH = (2019, 8)


def facts_in_month(spark: SparkSession, root: str) -> DataFrame:
    """All fact rows of one review month (``DEFAULT_MONTH``, August 2019), all agents."""
    return M.facts_in_month(_read(spark, root, "tariff_facts"), *DEFAULT_MONTH)


def general_profile_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of all agents and dates that pass the general code profile."""
    return M.profile_facts(_read(spark, root, "tariff_facts"), GENERAL_PROFILE)


def financial_profile_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of all agents and dates that pass the financial code profile."""
    return M.profile_facts(_read(spark, root, "tariff_facts"), FINANCIAL_PROFILE)


def b1_profile_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of all agents and dates that hold the residential B1 tariff."""
    return M.profile_facts(_read(spark, root, "tariff_facts"), B1_PROFILE)


def event_resolution_labels(spark: SparkSession, root: str) -> DataFrame:
    """The resolution label of every tariff act, as the report prints it."""
    return M.event_resolution_labels(_read(spark, root, "tariff_events"))


def latest_tariff_events(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's tariff acts on its latest effective date."""
    return M.latest_tariff_events(_read(spark, root, "tariff_events"))


def current_events_by_year(spark: SparkSession, root: str) -> DataFrame:
    """For every year, each agent's acts on its latest date within that year and
    the one before, flagged ordinary or not."""
    return M.current_events_by_year(_read(spark, root, "tariff_events"))


def residential_tariff_history(spark: SparkSession, root: str) -> DataFrame:
    """Applied conventional residential B1 tariffs of every agent and year."""
    return M.residential_tariff_history(_read(spark, root, "applied_tariffs"))


def network_tariff_history(spark: SparkSession, root: str) -> DataFrame:
    """Residential network-use tariffs of every agent and year."""
    return M.network_tariff_history(_read(spark, root, "network_tariffs"))


def latest_network_year(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's latest network-tariff year and its number of rows."""
    return M.latest_network_year(_read(spark, root, "network_tariffs"))


def petitions_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Petition rows and distinct letters per agent and review year."""
    return M.petitions_by_year(_read(spark, root, "petitions"))


def text_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stored spellings that the report's text comparison treats as equal."""
    return M.text_spelling_variants(_read(spark, root, "applied_tariffs"),
                                    _read(spark, root, "tariff_events"))


# ---------------------------------------------------------------------------
# Cover sheets


def load_requests(spark: SparkSession, root: str) -> DataFrame:
    """The clean list of listed agents; rejected requests are written, with
    the failed check, to a folder below the shared checkpoint folder."""
    rejected = f"{new_work_dir(spark, 'load_requests')}/rejected_requests"
    return S.load_requests(_read(spark, root, "review_requests"), rejected_path=rejected)


def request_cell_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per cover sheet: validity and how its agent cells are filled."""
    return S.request_cell_summary(_read(spark, root, "review_requests"))


def unknown_listed_agents(spark: SparkSession, root: str) -> DataFrame:
    """Listed cells whose agent appears in none of the six source tables."""
    return S.unknown_listed_agents(_sources(spark, root), _scope(spark, root))


def network_year_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    """Per listed cell, the network-tariff year chosen and whether any of its rows
    met the code conditions."""
    return S.network_year_fallbacks(_read(spark, root, "network_tariffs"), _scope(spark, root))


def b1_events_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Agents the current B1 extract skips because their latest act in the window
    is not ordinary."""
    return S.b1_events_dropped(_read(spark, root, "tariff_events"), _scope(spark, root))


def latest_version_facts(spark: SparkSession, root: str) -> DataFrame:
    """company_facts limited to each review's latest non-draft upload."""
    return S.latest_version_facts(_read(spark, root, "tariff_facts"),
                                  _read(spark, root, "upload_log"), _scope(spark, root))


def agent_review_status(spark: SparkSession, root: str) -> DataFrame:
    """One status line per listed cell with its row count in every extract."""
    return S.agent_review_status(_sources(spark, root), _scope(spark, root))


def latest_versions_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """latest_versions with the 0-based row index exported beside it, per request."""
    return X.latest_versions_ordinals(_read(spark, root, "upload_log"), _scope(spark, root))


def company_facts_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """company_facts with the 0-based row index exported beside it, per request."""
    return X.company_facts_ordinals(_read(spark, root, "tariff_facts"), _scope(spark, root))


# ---------------------------------------------------------------------------
# Report runs (write below the shared checkpoint folder)


def review_report(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the whole report for every cover sheet; return the row counts."""
    out = work or new_work_dir(spark, "review_report")
    return R.run_review_report(spark, _sources(spark, root),
                               _read(spark, root, "review_requests"), out)


def refresh_report_requests(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Merge the report of every cover sheet into a report store (first into
    an empty store, then again, which changes nothing); return the stored
    row counts."""
    store = work or new_work_dir(spark, "report_store")
    sources = _sources(spark, root)
    requests = _read(spark, root, "review_requests")
    R.refresh_report(spark, sources, requests, store)
    return R.refresh_report(spark, sources, requests, store).select(*R.COUNT_SCHEMA.names)


def sync_lake_copy(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Bring a lake copy of the six source tables up to date, writing only the years that
    differ; return the rows stored, added and removed per table and year."""
    from tarifflow.sources.sync import sync_lake
    return sync_lake(spark, _sources(spark, root), work or new_work_dir(spark, "lake_copy"))


def report_update(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Bring the lake copy and then the stored report up to date; return the rows stored,
    added and removed per request and extract."""
    folder = work or new_work_dir(spark, "report_update")
    return R.update_report(spark, _sources(spark, root), _read(spark, root, "review_requests"),
                           f"{folder}/lake", f"{folder}/report")


# ---------------------------------------------------------------------------
# Streams (run until caught up with the files present, then read back)


def _stream_dirs(spark: SparkSession, name: str, work: str | None) -> tuple[str, str]:
    base = work or new_work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def fact_ingest_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Land the fact table's files as a stream into a table partitioned by review year."""
    from tarifflow.streaming.facts import fact_ingest_stream as run
    out, checkpoint = _stream_dirs(spark, "fact_ingest", work)
    run(spark, table_path(root, "tariff_facts"), out, checkpoint)
    columns = [f.name for f in SOURCE_SCHEMAS["tariff_facts"].fields] + ["Ano"]
    return spark.read.parquet(out).select(*columns)


def company_facts_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keep company_facts of the cover sheets current while fact files arrive."""
    from tarifflow.streaming.facts import company_facts_stream as run
    out, checkpoint = _stream_dirs(spark, "company_facts_stream", work)
    scope = _scope(spark, root)
    run(spark, table_path(root, "tariff_facts"), scope, out, checkpoint)
    schema = X.company_facts(_read(spark, root, "tariff_facts"), scope).schema
    return spark.read.schema(schema).parquet(out)


def upload_latest_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keep each review's uploads at its latest non-draft time as upload files arrive."""
    from tarifflow.streaming import uploads as U
    out, checkpoint = _stream_dirs(spark, "upload_latest", work)
    U.upload_latest_stream(spark, table_path(root, "upload_log"), out, checkpoint)
    return U.read_latest(spark, out)


def upload_progress_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running per-review upload counters as upload files arrive."""
    from tarifflow.streaming import uploads as U
    out, checkpoint = _stream_dirs(spark, "upload_progress", work)
    U.upload_progress_stream(spark, table_path(root, "upload_log"), out, checkpoint)
    return U.read_progress(spark, out)


def snapshot_source_tables(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Copy the six source tables into a lake folder partitioned by year."""
    from tarifflow.sources.lake import snapshot_tables
    out = work or new_work_dir(spark, "lake")
    return snapshot_tables(spark, _sources(spark, root), out)


def run_parameterized_extract(spark: SparkSession, root: str) -> DataFrame:
    """Run the saved company-facts text with the year, month and agents of
    the most recent valid cover sheet."""
    from tarifflow.plans import saved_extracts as E
    params = E.latest_sheet_parameters(_read(spark, root, "review_requests"))
    if params is None:
        params = {"ano": 0, "mes": 1, "agentes": []}
    return E.run_saved_extract(spark, E.COMPANY_FACTS_TEXT, _sources(spark, root), params)


def technical_note_tables(spark: SparkSession, root: str) -> DataFrame:
    """The per agent-and-year tariff panel behind technical-note charts."""
    from tarifflow.plans.technical_notes import tariff_panel
    return tariff_panel(_read(spark, root, "tariff_facts"), _read(spark, root, "tariff_events"),
                        _read(spark, root, "applied_tariffs"),
                        _read(spark, root, "network_tariffs"))


def review_upload_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per review, days from the review date to its latest non-draft upload and to
    its last upload."""
    return M.review_upload_delays(_read(spark, root, "upload_log"))


def tariff_effect_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the number of ordinary tariff acts and the spread of their average
    effect."""
    from tarifflow.plans.technical_notes import effect_distribution
    return effect_distribution(_read(spark, root, "tariff_events"))


def upload_fact_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every upload of the log with the number of fact rows it carried."""
    return M.upload_fact_counts(_read(spark, root, "upload_log"),
                                _read(spark, root, "tariff_facts"))


def agent_tariff_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per agent and year, the applied B1 tariff, its change from the year before and
    the average effect of the year's tariff acts."""
    return V.agent_tariff_panel(_read(spark, root, "applied_tariffs"),
                                _read(spark, root, "tariff_events"))


def financial_year_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's financial items beside those of the year before."""
    return V.financial_year_comparison(_read(spark, root, "tariff_facts"),
                                       _read(spark, root, "upload_log"))


def upload_value_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in each review between its two latest non-draft uploads."""
    return V.upload_value_changes(_read(spark, root, "tariff_facts"),
                                  _read(spark, root, "upload_log"))


def review_dossier(spark: SparkSession, root: str) -> DataFrame:
    """Everything held on each agent and date, in one row."""
    return V.review_dossier(_read(spark, root, "tariff_facts"), _read(spark, root, "upload_log"),
                            _read(spark, root, "tariff_events"), _read(spark, root, "petitions"))


def consolidated_figures(spark: SparkSession, root: str) -> DataFrame:
    """One current figure per review and code combination, from the newest non-draft
    upload that has it."""
    return G.consolidated_figures(_read(spark, root, "tariff_facts"), _read(spark, root, "upload_log"))


def ordinary_act_audit(spark: SparkSession, root: str) -> DataFrame:
    """For each ordinary tariff act, the B1 tariff known before it took effect, the latest
    one and the published one."""
    return G.ordinary_act_audit(_read(spark, root, "tariff_facts"), _read(spark, root, "upload_log"),
                                _read(spark, root, "tariff_events"), _read(spark, root, "applied_tariffs"))
