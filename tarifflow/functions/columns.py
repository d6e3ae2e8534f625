"""Column expressions shared by the extracts. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarifflow.functions import profiles as P

# Text comparison of the report: case-insensitive, trailing spaces ignored,
# accents and leading or inner spaces significant.
REPORT_COLLATION = "UTF8_LCASE_RTRIM"


def all_of(conditions: Iterable[Column]) -> Column:
    """Conjunction of conditions (true for none)."""
    conds = list(conditions)
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def in_profile(profile: Mapping[str, Iterable[int]], prefix: str | None = None) -> Column:
    """True when every profiled column lies in its allow-list. A null code
    makes the test null, which every filter treats as false."""
    def col(name: str) -> Column:
        return F.col(f"{prefix}.{name}" if prefix else name)
    return all_of(col(c).isin(list(values)) for c, values in profile.items())


def general_profile() -> Column:
    return in_profile(P.GENERAL_PROFILE)


def financial_profile() -> Column:
    return in_profile(P.FINANCIAL_PROFILE)


def b1_profile() -> Column:
    return in_profile(P.B1_PROFILE)


def text_equals(col: Column | str, value: str,
                collation: str = REPORT_COLLATION) -> Column:
    """Text equality as the report compares text (see ``REPORT_COLLATION``).
    Null is never equal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, collation) == F.lit(value)


def texts_equal(values: Mapping[str, str], collation: str = REPORT_COLLATION) -> Column:
    return all_of(text_equals(c, v, collation) for c, v in values.items())


def normal_text(col: Column | str) -> Column:
    """The form two texts share when the report treats them as equal:
    trailing spaces removed, lower-cased (accents kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def is_ordinary_event(col: Column | str = "TipoEvento",
                      collation: str = REPORT_COLLATION) -> Column:
    """A tariff act counts as ordinary when its type is null or reads
    ``Ordinário`` under the report's text comparison."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | text_equals(c, P.ORDINARY_EVENT, collation)


def recode(col: Column | str, mapping: Mapping[int, int]) -> Column:
    """Replace the listed values, keep every other value (null included).
    One pass, so a target that is also a source does not chain."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None
                else expr.when(c == old, F.lit(new)))
    return c if expr is None else expr.otherwise(c)


def recode_uc(col: Column | str = "id_UC") -> Column:
    return recode(col, P.UC_RECODE).cast("int")


def resolution_label(num_ato: Column | str = "NumAto", reh: Column | str = "reh") -> Column:
    """``'REH ' + act number + '/' + last four characters of reh``.

    A missing part reads as empty text, so the label is never null: a missing
    act number gives ``REH /2019``.
    """
    n = F.col(num_ato) if isinstance(num_ato, str) else num_ato
    r = F.col(reh) if isinstance(reh, str) else reh
    return F.concat(F.lit("REH "), F.coalesce(n.cast("string"), F.lit("")),
                    F.lit("/"), F.coalesce(F.right(r, F.lit(4)), F.lit("")))


def sreag_reported(col: Column | str = "idSREAg") -> Column:
    """Register codes whose B1 tariff is reported: below 200, or 220."""
    c = F.col(col) if isinstance(col, str) else col
    return (c < P.B1_SREAG_BELOW) | c.isin(list(P.B1_SREAG_EXTRA))


def network_conditions() -> Column:
    """Residential network-use tariff: code contains the residential part and
    the post, unit and base codes are in their lists."""
    return (F.col("CodTar").contains(P.NETWORK_CODE_PART)
            & in_profile(P.NETWORK_CODE_LISTS))


def residential_b1_applied(collation: str = REPORT_COLLATION) -> Column:
    """Applied ordinary conventional residential B1 tariff rows."""
    return ((F.col("evento") == P.ORDINARY_TARIFF_EVENTO)
            & texts_equal(P.RESIDENTIAL_B1_TEXT, collation))


def is_draft(col: Column | str = "versao") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c >= P.DRAFT_VERSION


def sets_latest(version: Column | str = "versao",
                time: Column | str = "DatadeRegistro") -> Column:
    """Rows that may set a review's latest upload time: non-draft version
    (below 100) with a known time. Null versions never count."""
    v = F.col(version) if isinstance(version, str) else version
    t = F.col(time) if isinstance(time, str) else time
    return (v < P.DRAFT_VERSION) & t.isNotNull()
