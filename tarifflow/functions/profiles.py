"""Code profiles of the fact table and the text and code conditions of the
tariff extracts.

These values decide which fact rows a report shows, so they must stay exactly
as the review office uses them. Callers may pass their own profile instead.
"""

from __future__ import annotations

from types import MappingProxyType

# General profile: the allow-list of each code column for the company facts
# extract, one list per column in storage order.
GENERAL_PROFILE = MappingProxyType({
    "id_natureza_dado": (1, 2, 3, 4, 7),
    "id_detalhe_natureza": (1, 2, 3, 4, 99),
    "idDet1": (4, 6, 8, 12, 14, 15, 17, 20, 22, 24, 50, 51, 52, 70, 71, 120,
               130, 196, 203, 205, 999),
    "idDet2": (22, 29, 30, 50, 51, 52, 53, 54, 55, 60, 61, 62, 63, 73, 74, 79,
               81, 82, 86, 100, 101, 102, 104, 106, 140, 143, 144, 150, 176,
               247, 250, 350, 999999),
    "idDet3": (11, 73, 74, 81, 82, 102, 106, 110, 111, 112, 120, 123, 167, 178,
               179, 180, 182, 183, 184, 198, 201, 220, 234, 235, 240, 241, 242,
               502, 503, 510, 512, 514, 515, 516, 518, 519, 522, 523, 524, 525,
               526, 527, 528, 529, 530, 531, 532, 533, 999),
    "id_grupo_tarifa": (1, 2, 3, 4, 99),
    "id_detalhe_grupo_tarifa": (1, 2, 3, 7, 8, 9, 10, 11, 12, 14, 15, 16, 17,
                                18, 19, 24, 25, 28, 29, 30, 999),
    "id_tipo_tarifa": (1, 2, 3, 9),
    "id_subgrupo": (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 20, 21, 22, 99),
    "id_posto": (9,),
    "id_unidade": (2, 3, 4, 5, 99),
    "id_UC": (0, 39, 40, 43, 44, 47, 63, 69, 72, 86, 370, 382, 383, 385, 390,
              391, 396, 400, 404, 405, 2866, 5216, 5368, 5697, 5707, 6587,
              6898, 99999),
})

# idDet3 codes of the general profile that the financial profile leaves out.
_NOT_FINANCIAL_DET3 = (11, 110, 111, 112, 182, 183, 184, 198, 201)

# Financial profile: the allow-lists of the financial items extract.
FINANCIAL_PROFILE = MappingProxyType({
    "id_natureza_dado": (2,),
    "id_detalhe_natureza": (2,),
    "idDet1": (20, 22, 999),
    "idDet2": (60, 62, 999999),
    "idDet3": tuple(c for c in GENERAL_PROFILE["idDet3"]
                    if c not in _NOT_FINANCIAL_DET3),
    "id_grupo_tarifa": GENERAL_PROFILE["id_grupo_tarifa"],
    "id_detalhe_grupo_tarifa": GENERAL_PROFILE["id_detalhe_grupo_tarifa"],
    "id_tipo_tarifa": (3, 9),
    "id_subgrupo": (3, 99),
    "id_posto": (9,),
    "id_unidade": (3,),
    "id_UC": (99999,),
})

# Residential B1 tariff: the one code combination that holds it.
B1_PROFILE = MappingProxyType({
    "id_natureza_dado": (7,),
    "id_detalhe_natureza": (99,),
    "idDet1": (130,),
    "idDet2": (999999,),
    "idDet3": (999,),
    "id_grupo_tarifa": (99,),
    "id_detalhe_grupo_tarifa": (999,),
    "id_tipo_tarifa": (9,),
    "id_subgrupo": (99,),
    "id_posto": (9,),
    "id_unidade": (5,),
    "id_UC": (99999,),
})

# Consumer-unit codes renumbered in the company facts extract (old -> new).
UC_RECODE = MappingProxyType({396: 1000042, 69: 1000041, 5216: 1000040})

# Register codes of agents whose B1 tariff is reported: below the bound, or
# one of the listed exceptions.
B1_SREAG_BELOW = 200
B1_SREAG_EXTRA = (220,)

# Event type of an ordinary tariff act; a null type also counts as ordinary.
ORDINARY_EVENT = "Ordinário"

# Applied-tariff text conditions of the residential B1 series (compared
# ignoring case and trailing spaces), and the ordinary-tariff event code.
RESIDENTIAL_B1_TEXT = MappingProxyType({
    "BaseTarifaria": "Tarifa de Aplicação",
    "SUBGRUPO": "b1",
    "modalidade": "convencional",
    "classe": "residencial",
    "SUBCLASSE": "residencial",
    "detalhe": "não se aplica",
})
ORDINARY_TARIFF_EVENTO = 0

# Network-tariff conditions of the residential network-use tariff.
NETWORK_CODE_PART = "050100101"
NETWORK_CODE_LISTS = MappingProxyType({
    "SAMP_POSTO_TARIFARIO": (1, 2, 4),
    "SAMP_UNIDADE_PRIMARIA": (2, 3),
    "SAMP_UNIDADE_SECUNDARIA": (2,),
    "SAMP_UNIDADE_TERCIARIA": (2, 3),
    "SAMP_BASE_TARIFA": (5,),
})

# Versions at or above this number are drafts.
DRAFT_VERSION = 100
