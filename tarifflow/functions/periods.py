"""Predicates for the requested period of a run.

The extracts join sources to cover sheets on year and month, which Catalyst
cannot push into a scan. These predicates restate the requested period as
literal date or year ranges (one per requested month or year when there are
few, else one from first to last), which reach the Parquet scan, and as a
filter on the year partition column of lake copies, which skips whole years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifflow.sources.requests import RequestScope
from tarifflow.sources.tables import PART_YEAR


def _date(y: int, m: int) -> Column:
    return F.lit(f"{y:04d}-{m:02d}-01").cast("date")


def _any_of(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def requested_months(scope: RequestScope, col: str) -> Column:
    """Literal date ranges covering every requested review month: one range
    per month when there are few, else one from the first to the last."""
    if scope.first_month is None:
        return F.lit(False)
    if scope.months:
        conds = []
        for y, m in scope.months:
            y_end, m_end = (y + 1, 1) if m == 12 else (y, m + 1)
            conds.append((F.col(col) >= _date(y, m)) & (F.col(col) < _date(y_end, m_end)))
        return _any_of(conds)
    (y0, m0), (y1, m1) = scope.first_month, scope.last_month
    y_end, m_end = (y1 + 1, 1) if m1 == 12 else (y1, m1 + 1)
    return (F.col(col) >= _date(y0, m0)) & (F.col(col) < _date(y_end, m_end))


def requested_years(scope: RequestScope, col: str, back: int = 0, shift: int = 0,
                is_date: bool = True) -> Column:
    """Literal ranges covering the requested years, each widened ``back``
    years into the past and moved by ``shift`` years."""
    if scope.first_year is None:
        return F.lit(False)
    if scope.years:
        wanted = sorted({y + shift - k for y in scope.years for k in range(back + 1)})
    else:
        wanted = None
    if not is_date:
        if wanted is not None:
            return F.col(col).isin(wanted)
        return F.col(col).between(scope.first_year - back + shift, scope.last_year + shift)
    spans = ([(y, y) for y in wanted] if wanted is not None
             else [(scope.first_year - back + shift, scope.last_year + shift)])
    merged: list[list[int]] = []
    for lo, hi in spans:
        if merged and lo <= merged[-1][1] + 1:
            merged[-1][1] = hi
        else:
            merged.append([lo, hi])
    return _any_of([(F.col(col) >= _date(lo, 1)) & (F.col(col) < _date(hi + 1, 1))
                    for lo, hi in merged])


def prune_years(df: DataFrame, scope: RequestScope, back: int = 0) -> DataFrame:
    """On a lake copy partitioned by year, also filter the partition column,
    so whole years are skipped without opening their files."""
    if PART_YEAR not in df.columns or scope.first_year is None:
        return df
    if scope.years:
        wanted = sorted({y - k for y in scope.years for k in range(back + 1)})
        return df.where(F.col(PART_YEAR).isin(wanted))
    return df.where(F.col(PART_YEAR).between(scope.first_year - back, scope.last_year))
