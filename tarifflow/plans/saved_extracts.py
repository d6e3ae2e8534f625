"""Saved extract texts: SQL run with bound parameters over the source tables.

An analyst keeps an extract as SQL text with parameter markers and runs it
with the year, month and agents of a cover sheet. The text is handed to Spark
SQL as is (``spark.sql(text, args=...)``); the result's columns are the ones
the text names. Parameters are bound as literals, never spliced into the
text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions.profiles import GENERAL_PROFILE
from tarifflow.sources.requests import cell_is_filled, listed_agent, request_is_valid


def run_saved_extract(spark: SparkSession, text: str, tables: Mapping[str, DataFrame],
                      args: Mapping[str, Any] | Sequence[Any] | None = None) -> DataFrame:
    """Run ``text`` with ``args`` bound (named ``:name`` markers for a
    mapping, ``?`` markers for a sequence) over ``tables``, each visible to
    the text under its name. Lists are bound as arrays."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

    def bind(value):
        if isinstance(value, (list, tuple)):
            return F.array(*[F.lit(v) for v in value])
        return value

    if args is None:
        return spark.sql(text)
    if isinstance(args, Mapping):
        return spark.sql(text, args={k: bind(v) for k, v in args.items()})
    return spark.sql(text, args=[bind(v) for v in args])


def _in_list(col: str, values) -> str:
    return f"{col} IN ({', '.join(str(v) for v in values)})"


# The company facts extract as a saved text: facts of the bound agents for
# the bound review year and month that pass the general code profile, with
# the consumer-unit codes renumbered after the filter.
COMPANY_FACTS_TEXT = f"""
SELECT sigla, year(dataRevrea) AS Ano, IdAgente, idSREAg, id_natureza_dado,
       id_detalhe_natureza, idDet1, idDet2, idDet3, id_grupo_tarifa,
       id_detalhe_grupo_tarifa, id_tipo_tarifa, id_subgrupo, id_posto, id_unidade,
       CASE id_UC WHEN 396 THEN 1000042 WHEN 69 THEN 1000041 WHEN 5216 THEN 1000040
                  ELSE id_UC END AS id_UC,
       valor, DatadeRegistro
FROM tariff_facts
WHERE dataRevrea >= make_date(:ano, :mes, 1)
  AND dataRevrea < add_months(make_date(:ano, :mes, 1), 1)
  AND array_contains(:agentes, IdAgente)
  AND {' AND '.join(_in_list(c, v) for c, v in GENERAL_PROFILE.items())}
"""


def latest_sheet_parameters(review_requests: DataFrame) -> dict[str, Any] | None:
    """Year, month and listed agents of the most recent valid cover sheet
    (highest ``request_id``), as extract parameters. One sheet's cells are a
    handful of values, so they are fetched to bind them."""
    latest = (review_requests.where(request_is_valid())
              .agg(F.max("request_id").alias("r")).first()["r"])
    if latest is None:
        return None
    sheet = review_requests.where(F.col("request_id") == latest)
    head = sheet.agg(F.max("ano").alias("ano"), F.max("mes").alias("mes")).first()
    agents = sorted({r[0] for r in sheet.where(cell_is_filled())
                     .select(listed_agent()).collect() if r[0] is not None})
    return {"ano": head["ano"], "mes": head["mes"], "agentes": agents}


