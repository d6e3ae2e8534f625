"""Declared schemas of the six source tables and the cover-sheet table.

Column names are those of the source system; they also name the output columns of
the extracts, so they are kept as spelt there.
"""

from __future__ import annotations

from pyspark.sql import types as T

_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The twelve code columns of a fact row, in storage order. Together they say
# what the single measure ``valor`` means.
CODE_COLUMNS = (
    "id_natureza_dado", "id_detalhe_natureza", "idDet1", "idDet2", "idDet3",
    "id_grupo_tarifa", "id_detalhe_grupo_tarifa", "id_tipo_tarifa",
    "id_subgrupo", "id_posto", "id_unidade", "id_UC",
)

TARIFF_FACTS = _struct(
    ("sigla", _S), ("dataRevrea", _DATE), ("IdAgente", _I), ("idSREAg", _I),
    *[(c, _I) for c in CODE_COLUMNS],
    ("valor", _D), ("DatadeRegistro", _TS), ("versao", _I),
)

UPLOAD_LOG = _struct(
    ("idComentario", _L), ("idagente", _I), ("dataRevrea", _DATE),
    ("versao", _I), ("DatadeRegistro", _TS), ("usuario", _S),
    ("comentario", _S),
)

TARIFF_EVENTS = _struct(
    ("IdEvento", _L), ("Empresa", _I), ("DataVigencia", _DATE),
    ("TipoEvento", _S), ("reh", _S), ("NumAto", _I), ("Processo", _S),
    ("EfeitoMedio", _D),
)

APPLIED_TARIFFS = _struct(
    ("IdAgente", _I), ("AnoRef", _I), ("evento", _I), ("BaseTarifaria", _S),
    ("SUBGRUPO", _S), ("modalidade", _S), ("classe", _S), ("SUBCLASSE", _S),
    ("detalhe", _S), ("TUSD", _D), ("TE", _D),
)

PETITIONS = _struct(
    ("DataRevRea", _DATE), ("idAgente", _I), ("carta", _S),
    ("TipoProcesso", _S), ("resumo", _S),
)

NETWORK_TARIFFS = _struct(
    ("AGENTE_TAR", _I), ("IdAgente", _I), ("AnoRef", _I), ("CodTar", _S),
    ("SAMP_POSTO_TARIFARIO", _I), ("SAMP_SUBGRUPO", _I),
    ("SAMP_UNIDADE_PRIMARIA", _I), ("SAMP_UNIDADE_SECUNDARIA", _I),
    ("SAMP_UNIDADE_TERCIARIA", _I), ("SAMP_BASE_TARIFA", _I),
    ("Nao_se_aplica", _D), ("Baixa_Renda", _D),
)

REVIEW_REQUESTS = _struct(
    ("request_id", _L), ("ano", _I), ("mes", _I), ("pos", _I),
    ("idAgente", _D),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "tariff_facts": TARIFF_FACTS,
    "upload_log": UPLOAD_LOG,
    "tariff_events": TARIFF_EVENTS,
    "applied_tariffs": APPLIED_TARIFFS,
    "petitions": PETITIONS,
    "network_tariffs": NETWORK_TARIFFS,
}

SCHEMAS: dict[str, T.StructType] = {
    **SOURCE_SCHEMAS,
    "review_requests": REVIEW_REQUESTS,
}

# Columns that the operational database calls otherwise.
DATABASE_NAMES = {"BaseTarifária": "BaseTarifaria", "Nao se aplica": "Nao_se_aplica"}

# The date or year column each source table is partitioned by in the lake copy.
YEAR_SOURCE = {
    "tariff_facts": ("dataRevrea", "date"),
    "upload_log": ("dataRevrea", "date"),
    "tariff_events": ("DataVigencia", "date"),
    "applied_tariffs": ("AnoRef", "year"),
    "petitions": ("DataRevRea", "date"),
    "network_tariffs": ("AnoRef", "year"),
}
