"""Tests for each mart's business rules, using inputs small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fiscalake.plans.dimensions import dm_area
from fiscalake.plans.star import Relations
from fiscalake.staging.tables import KEYS
from tests.helpers import to_multiset, create_table_df

CERTIFICATION_ROW = {
    "id_memo_requerimiento": 1,
    "id_anio": 2023,
    "siaf_certificado": "C1",
    "esta_cert": "A",
    "tipo_cert": "DP",
}
REQUEST_ROW = {"id_memo_requerimiento": 1, "id_anio": 2023, "id_area": 1}
FUNDING_SOURCE_ROW = {"id_fuente": 1, "siaf_codigo": "01", "esta_fuente": "1"}
CLASSIFIER_ROW = {
    "id_clasificador": 1,
    "codigo_siaf": "K1",
    "cod_clasif": "23.1",
    "nomb_clasif": "Paper",
    "activo_clasif": 1,
}

# Minimal rows for every input table, with matching join keys.
MATCHING_ROWS = {
    **dict.fromkeys(KEYS, [{}]),
    "vw_certificacion": [CERTIFICATION_ROW],
    "memo_requerimiento": [REQUEST_ROW],
    "area": [
        {"id_area": area_id, "cod_siaf_area": code}
        for area_id, code in enumerate(["0101", "0202", "", None], 1)
    ],
    "fuente": [FUNDING_SOURCE_ROW],
    "clasificador": [CLASSIFIER_ROW],
    "meta_institucional_siaf": [
        {"id_meta_institucional": 7, "sec_func": "F1", "id_anio": 2023}
    ],
    "meta_institucional": [{"id_meta_institucional": 7}],
    "vw_pim": [{"id_area": 1, "id_fuente": 1, "id_clasificador": 1}],
}


@pytest.fixture
def mart(spark):
    """Return a factory that builds a mart from `MATCHING_ROWS` plus overrides and collects the selected columns."""

    def build_mart(name: str, columns: str, **overrides):
        inputs = MATCHING_ROWS | overrides

        class StubRelations(Relations):
            def resolve(self, table_name):
                return (
                    create_table_df(spark, table_name, *inputs[table_name])
                    if table_name in inputs
                    else super().resolve(table_name)
                )

        return to_multiset(StubRelations()[name].select(*columns.split()))

    return build_mart


def test_area_dimension_always_includes_three_top_level_rows(spark):
    top_level_df = dm_area(create_table_df(spark, "area"), institution="COLLEGE")
    assert top_level_df.count() == 3
    assert top_level_df.where(F.col("nivel") == 0).first() == (
        10000,
        "000",
        "0000",
        "COLLEGE",
        0,
        None,
    )


def test_area_dimension_selects_areas_and_promoted_offices(mart):
    areas = [
        {
            "id_area": 1,
            "area_name": "F01",
            "cod_siaf_area": "0101",
            "id_parent_area": 10468,
        },
        {"id_area": 2, "area_name": "Añó", "cod_siaf_area": "", "id_parent_area": None},
        {"id_area": 3, "area_name": "F03", "cod_siaf_area": None},
        {"id_area": 4, "area_name": "F04", "cod_siaf_area": "0001"},
        {
            "id_area": 10383,
            "area_name": "D6501",
            "cod_siaf_area": "0000",
            "id_parent_area": 10030,
        },
        {
            "id_area": 10385,
            "area_name": "D6502",
            "cod_siaf_area": "0303",
            "id_parent_area": 5,
        },
    ]
    top_level_rows = [
        (10000, "0000", None),
        (11327, "0001", 10000),
        (10468, "1000", 10000),
    ]
    selected_rows = [(1, "0101", 10468), (2, None, 11327), (10383, "0000", 11327)]
    assert mart(
        "dm_area", "id_area cod_siaf_area idsuperior", area=areas * 2
    ) == to_multiset(top_level_rows + selected_rows)


def test_funding_source_descriptions_are_uppercased_before_cleaning(mart):
    sources = [
        FUNDING_SOURCE_ROW | {"id_fuente": 5, "desc_fuente": text}
        for text in ("año ", "None", "\\n")
    ]
    excluded_sources = [
        FUNDING_SOURCE_ROW | {"id_fuente": 6},
        FUNDING_SOURCE_ROW | {"esta_fuente": "0"},
    ]
    assert mart(
        "dm_fuente", "desc_fuente", fuente=sources + excluded_sources
    ) == to_multiset([("AÑO ",), ("NONE",), (None,)])


def test_certified_amount_is_repeated_in_full_for_every_requesting_area(mart):
    amounts = {"086": 100, "000": -30, "031": 9}
    movements = [
        {"cod_doc": code, "monto_nacional": amount} for code, amount in amounts.items()
    ]
    requests = [REQUEST_ROW | {"id_area": area_id} for area_id in (1, 1, 2, 3, 4)]
    facts = mart(
        "hechos_institucional_consolidados",
        "cod_siaf_area monto",
        certificado_secuencia=movements,
        memo_requerimiento=requests,
    )
    assert facts == to_multiset([("0101", 70), ("0202", 70), (None, 70), ("0000", 70)])


def test_certificate_without_staged_header_gets_default_area_and_one_row_per_unit(mart):
    movements = [{"sec_ejec": unit, "monto_nacional": 5} for unit in ("U1", "U2")]
    facts = mart(
        "hechos_institucional_consolidados",
        "cod_siaf_area monto",
        certificado=[],
        certificado_secuencia=movements,
    )
    assert facts == to_multiset([("0000", 5)] * 2)


@pytest.mark.parametrize(
    "replaced, copies",
    [
        ({"certificado_fase": [{"fuente_financ": " 01"}]}, 1),
        ({"certificado_fase": [{"fuente_financ": "\t01"}]}, 0),
        ({"certificado_fase": [{}, {"sec_ejec": "U2"}]}, 2),
        ({"certificado_secuencia": [{}, {"monto_nacional": 1}]}, 1),
        ({"certificado_secuencia": [{}, {"num_doc": "other"}]}, 2),
        ({"meta_institucional": []}, 0),
        ({"clasificador": [CLASSIFIER_ROW | {"activo_clasif": 0}]}, 0),
    ],
)
def test_certificate_line_join_cardinality(mart, replaced, copies):
    lines = mart(
        "dm_certificado", "cod_siaf_area siaf_id_fuente generica idmeta", **replaced
    )
    assert lines == to_multiset([("0101", "01", "23", 7)] * copies)


@pytest.mark.parametrize(
    "replaced, copies",
    [
        ({"expediente_secuencia": [{}, {"fecha_mod": date(2023, 12, 31)}]}, 1),
        ({"expediente_secuencia": [{"fecha_mod": date(2024, 1, 1)}]}, 0),
        (
            {
                "expediente_fase": [
                    {"fuente_financ": code} for code in ("88", None, " 88")
                ]
            },
            1,
        ),
        ({"expediente_fase": [{"certificado": None}]}, 0),
        ({"expediente_fase": [{}, {"fase": "C"}]}, 2),
        ({"expediente": [{}, {}, {"sec_area": "0000"}]}, 2),
        (
            {
                "clasificador": [
                    CLASSIFIER_ROW,
                    CLASSIFIER_ROW,
                    CLASSIFIER_ROW | {"cod_clasif": "23.2", "activo_clasif": 0},
                ]
            },
            2,
        ),
    ],
)
def test_spending_line_join_cardinality(mart, replaced, copies):
    assert mart("dm_expediente", "area_siaf generica", **replaced) == to_multiset(
        [("0000", "23")] * copies
    )


def test_spending_line_without_header_or_classifier_is_kept_with_line_amount(mart):
    lines = mart(
        "dm_expediente",
        "area_siaf clasificador monto_nacional",
        expediente=[],
        clasificador=[],
        expediente_secuencia=[{"monto_nacional": 9}],
        expediente_meta=[{"monto_nacional": 4}],
    )
    assert lines == to_multiset([("0000", None, 4)])


def test_budget_keeps_inactive_sources_and_drops_unknown_ones(mart):
    assert mart(
        "hechos_pim", "generica", fuente=[FUNDING_SOURCE_ROW | {"esta_fuente": "0"}]
    ) == to_multiset([("Paper",)])
    assert not mart(
        "hechos_pim", "generica", fuente=[FUNDING_SOURCE_ROW | {"id_fuente": 2}]
    )
