"""Cover sheets: validate requests and turn agent cells into listed agents.

A request is one cover sheet (``request_id``) with a review year ``ano`` and
month ``mes``; each of its rows is one agent cell at position ``pos``. A request
is valid when ``ano`` is set and ``mes`` lies in 1-12. A filled cell (agent id
neither null nor NaN) lists agent ``trunc(idAgente)``; an agent listed twice
is listed once per cell, so its rows appear twice in the extracts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

VALID_MONTHS = (1, 12)

# Up to this many distinct requested months (or years) are pushed into source
# scans as a list of ranges; beyond it, one range from the first to the last.
PERIOD_LIST_LIMIT = 64


def request_is_valid(ano: str = "ano", mes: str = "mes"):
    return F.col(ano).isNotNull() & F.col(mes).between(*VALID_MONTHS)


def cell_is_filled(col: str = "idAgente"):
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def listed_agent(col: str = "idAgente"):
    """Agent id of a cell: the typed number truncated toward zero. An id out
    of the integer range names no agent and becomes null."""
    return F.col(col).try_cast("int")


def listed_cells(review_requests: DataFrame) -> DataFrame:
    """One row per filled cell of a valid request:
    ``request_id, pos, ano, mes, idAgente`` (idAgente as int)."""
    return (review_requests
            .where(request_is_valid() & cell_is_filled())
            .select("request_id", "pos", "ano", "mes",
                    listed_agent().alias("idAgente")))


def valid_requests(review_requests: DataFrame) -> DataFrame:
    """One row per valid request, filled cells or not: ``request_id, ano, mes``."""
    return (review_requests.where(request_is_valid())
            .groupBy("request_id").agg(F.max("ano").alias("ano"),
                                       F.max("mes").alias("mes")))


def rejected_requests(review_requests: DataFrame) -> DataFrame:
    """Requests that fail validation, with the check that failed."""
    per_request = review_requests.groupBy("request_id").agg(
        F.max("ano").alias("ano"), F.max("mes").alias("mes"))
    reason = (F.when(F.col("ano").isNull(), F.lit("year is missing"))
              .when(F.col("mes").isNull(), F.lit("month is missing"))
              .when(~F.col("mes").between(*VALID_MONTHS),
                    F.lit("month is outside 1-12")))
    return (per_request.where(~F.coalesce(request_is_valid(), F.lit(False)))
            .select("request_id", "ano", "mes", reason.alias("failed_check")))


@dataclass(frozen=True)
class RequestScope:
    """The cells and requests of one run, plus their size and period.

    ``n_cells`` decides whether the cell table may be broadcast, and the
    period bounds are pushed into the source scans as literal date ranges
    (Catalyst cannot push a join on ``year(date)`` into a Parquet scan).
    """

    cells: DataFrame
    requests: DataFrame
    n_cells: int
    n_requests: int
    first_year: int | None
    last_year: int | None
    first_month: tuple[int, int] | None
    last_month: tuple[int, int] | None
    months: tuple[tuple[int, int], ...] | None = None
    years: tuple[int, ...] | None = None

    @property
    def empty(self) -> bool:
        return self.n_requests == 0


def plan_requests(review_requests: DataFrame) -> RequestScope:
    """Clean the cover sheets and measure them, usually in one small job.

    The valid rows are aggregated per requested month; when there are at
    most ``PERIOD_LIST_LIMIT`` months, every figure is summed from those few
    rows. Otherwise a second aggregate gives the totals and the period is
    pushed as one range.
    """
    cells = listed_cells(review_requests)
    requests = valid_requests(review_requests)
    valid = review_requests.where(request_is_valid())
    key = F.col("ano") * 100 + F.col("mes")
    per_month = (valid.groupBy(key.alias("k"))
                 .agg(F.count_distinct("request_id").alias("n_requests"),
                      F.count(F.when(cell_is_filled(), 1)).alias("n_cells"))
                 .limit(PERIOD_LIST_LIMIT + 1).collect())
    if len(per_month) <= PERIOD_LIST_LIMIT:
        keys = sorted(r["k"] for r in per_month)
        months = tuple((k // 100, k % 100) for k in keys)
        years = tuple(sorted({y for y, _ in months}))
        return RequestScope(
            cells=cells, requests=requests,
            n_cells=sum(int(r["n_cells"]) for r in per_month),
            # A request spread over several months is counted once per
            # month: an upper bound, which is what broadcast sizing needs.
            n_requests=sum(int(r["n_requests"]) for r in per_month),
            first_year=years[0] if years else None,
            last_year=years[-1] if years else None,
            first_month=months[0] if months else None,
            last_month=months[-1] if months else None,
            months=months, years=years)
    stats: Row = valid.agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.count(F.when(cell_is_filled(), 1)).alias("n_cells"),
        F.min("ano").alias("y0"), F.max("ano").alias("y1"),
        F.min(key).alias("m0"), F.max(key).alias("m1"),
    ).first()
    m0, m1 = stats["m0"], stats["m1"]
    return RequestScope(
        cells=cells, requests=requests,
        n_cells=int(stats["n_cells"] or 0),
        n_requests=int(stats["n_requests"] or 0),
        first_year=stats["y0"], last_year=stats["y1"],
        first_month=(m0 // 100, m0 % 100), last_month=(m1 // 100, m1 % 100),
        months=None, years=None,
    )


def requests_from_sheet(spark, ano: int | None, mes: int | None, agents, request_id: int = 1):
    """The request table of one cover sheet typed by hand: its year, month
    and agent cells in order (``None`` for a blank cell). A sheet with no
    agents is one row with a blank cell, so it still counts as a request."""
    from tarifflow.sources.schemas import REVIEW_REQUESTS
    cells = list(agents) or [None]
    rows = [(request_id, ano, mes, pos, None if a is None else float(a))
            for pos, a in enumerate(cells)]
    return spark.createDataFrame(rows, REVIEW_REQUESTS)
