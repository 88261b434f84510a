"""Tests for audit queries, using small inputs with hand-computed expected results."""

import pytest

from fiscalake.audits import fields, lookups
from fiscalake.plans.star import Relations
from fiscalake.sources.masters import MASTERS
from fiscalake.staging.tables import KEYS
from tests.helpers import to_multiset, create_table_df


@pytest.fixture
def audit(spark, warehouse):
    """Return a function that loads the given rows into the warehouse and runs a query against it."""

    def run(query, **tables):
        for name, rows in tables.items():
            warehouse.table(name).replace(create_table_df(spark, name, *rows))
        return to_multiset(query(spark, str(warehouse.path)))

    return run


def test_offices_at_any_depth_roll_up_to_their_branch(audit):
    parents = [(10468, 10000), (1, 10468), (2, 1), (3, 2), (3, 2), (4, 11327), (5, 5)]
    actual = audit(
        fields.requests_by_branch,
        area=[{"id_area": area, "id_parent_area": parent} for area, parent in parents],
        memo_requerimiento=[
            {"id_anio": 2023, "id_area": area} for area in (10468, 1, 2, 3, 4, 5, 99)
        ],
    )
    assert actual == to_multiset([(2023, 10468, 4), (2023, 11327, 2)])


def test_line_with_duplicate_classifier_code_is_counted_once(audit):
    codes = [("same", "23.1"), ("same", "23.2"), ("split", "23.1"), ("split", "26.1")]
    actual = audit(
        fields.lines_by_expense_class,
        clasificador=[
            {"codigo_siaf": code, "cod_clasif": dotted_code, "activo_clasif": 1}
            for code, dotted_code in codes
        ],
        certificado_meta=[
            {"id_clasificador": code, "monto_nacional": 5}
            for code in ("same", "split", "unknown")
        ],
    )
    assert actual == to_multiset(
        [("2023", "23", 1, 5), ("2023", "ambiguous", 1, 5), ("2023", None, 1, 5)]
    )


def test_null_descriptions_are_not_reported_as_duplicates(audit):
    phases = [
        {"glosa": text, "monto_nacional": 1}
        for text in (None, None, "Año", "AÑO", "alone")
    ]
    assert audit(fields.repeated_descriptions, certificado_fase=phases) == to_multiset(
        [("2023", "AÑO", 2, 2)]
    )


def test_budget_with_inactive_source_or_below_class_level_has_no_dimension_match(spark):
    line = {"id_periodo_pla": 2023, "id_area": 1, "id_fuente": 1, "id_clasificador": 1}
    rows_by_table = {
        "area": [{"id_area": 1, "area_name": "F01", "cod_siaf_area": "0101"}],
        "fuente": [
            {"id_fuente": n, "siaf_codigo": f"0{n}", "esta_fuente": str(n)}
            for n in (0, 1)
        ],
        "clasificador": [
            {"id_clasificador": n, "cod_clasif": "23", "id_nivel": n + 1}
            for n in (1, 23)
        ],
        "vw_pim": [
            line,
            line | {"id_fuente": 0, "monto_pim": 7},
            line | {"id_clasificador": 23, "monto_pim": 9},
        ],
    }
    tables = Relations(
        {
            name: create_table_df(spark, name, *rows_by_table.get(name, []))
            for name in [*KEYS, *MASTERS]
        }
    )
    assert to_multiset(lookups.dimension_coverage(tables)) == to_multiset(
        [
            ("hechos_pim", "dm_fuente", "2023", "00", 1, 7),
            ("hechos_pim", "dm_generica", "2023", "23", 1, 9),
        ]
    )
