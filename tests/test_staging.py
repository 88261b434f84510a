"""Tests for staging filters, projection, null normalization, type casting and table specs."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, StructType

from fiscalake.folder import DataFolder
from fiscalake.operators.filters import YearWindow, build_allowlist_condition
from fiscalake.operators.projection import conform_to_schema, normalize_nulls, project
from fiscalake.staging import queries
from fiscalake.staging.config import load_config, parse_config
from fiscalake.staging.spec import YEARS_PLACEHOLDER, TableSpec, check_specs
from fiscalake.staging.tables import DBASE_SPECS, EXTRACT_SPECS, source_schema
from tests.helpers import (
    assert_df_equal,
    to_multiset,
    run_duckdb,
    create_df,
    plan,
    settings,
)


@pytest.mark.parametrize(
    "allowed, kept",
    [
        ({"text": ["2"]}, [1]),
        ({"text": [2]}, []),
        ({"text": [2, ""]}, [2]),
        ({"number": ["2"]}, []),
        ({"number": [2]}, [1, 3]),
        ({"text": None}, [1, 2]),
        ({"text": None, "number": [2]}, [1]),
        ({"text": []}, []),
        ({"TEXT": None}, []),
        ({}, [1, 2, 3]),
    ],
)
def test_allowlist_is_strict_about_types_names_and_nulls(spark, allowed, kept):
    df = create_df(
        spark,
        "id int, text string, number int",
        (1, "2", 2),
        (2, "", None),
        (3, None, 2),
    )
    assert (
        sorted(
            row.id
            for row in df.where(build_allowlist_condition(df.schema, allowed)).collect()
        )
        == kept
    )


def test_year_window_is_inclusive_and_rejects_reversed_bounds():
    assert YearWindow.ending(2024).texts == ["2022", "2023", "2024"]
    assert YearWindow(2023, 2023).texts == ["2023"]
    with pytest.raises(ValueError, match="reversed"):
        YearWindow(2024, 2022)


def test_project_prefers_field_map_and_fills_missing_fields_with_null(spark):
    raw_df = create_df(spark, "X int, A int, `b.c` int", (1, 9, 5))
    projected_df = project(raw_df, ["A", "B", "C", "x", "b.c"], {"A": "X", "C": "X"})
    assert projected_df.first().asDict() == {
        "a": 1,
        "b": None,
        "c": 1,
        "x": None,
        "b.c": 5,
    }


def test_normalize_nulls_replaces_only_exact_null_markers(spark):
    texts = ["", "None", "\\N", " ", "none", "\\n", "N"]
    raw_df = create_df(
        spark,
        "text string, zero int, flag boolean",
        *((text, 0, False) for text in texts),
    )
    assert to_multiset(normalize_nulls(raw_df)) == to_multiset(
        [(text, 0, False) for text in [None, None, None, *texts[3:]]]
    )


def test_conform_matches_by_name_casts_and_fills_defaults(spark):
    target_schema = StructType.fromDDL(
        "year int, day date, amount decimal(5,2), origin string, note string"
    )
    raw_df = create_df(
        spark,
        "AMOUNT string, Day string, YEAR string",
        ("1.005", "2024-02-29", " 2024"),
        (None, None, None),
    )
    conformed_df = conform_to_schema(raw_df, target_schema, {"origin": "dbf"})
    assert conformed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in target_schema
    ]
    expected_values = [(2024, date(2024, 2, 29), Decimal("1.01")), (None, None, None)]
    assert to_multiset(conformed_df) == to_multiset(
        [(*values, "dbf", None) for values in expected_values]
    )


def test_conform_rejects_column_not_in_target_schema(spark):
    with pytest.raises(ValueError, match="no column named extra"):
        conform_to_schema(
            create_df(spark, "a int, extra int"), StructType.fromDDL("a int")
        )


@pytest.mark.parametrize(
    "source, value, target",
    [
        ("string", "1.9", "int"),
        ("double", 1.9, "int"),
        ("bigint", 2**40, "int"),
        ("string", "1,5", "decimal(5,2)"),
        ("string", "1000", "decimal(5,2)"),
        ("string", "2024", "date"),
        ("string", "2023-02-29", "date"),
        ("string", None, "string not null"),
    ],
)
def test_conform_rejects_invalid_value_even_without_ansi_mode(
    spark, source, value, target
):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        Exception, match="cell: "
    ):
        conform_to_schema(
            create_df(spark, f"cell {source}", (value,)),
            StructType.fromDDL(f"cell {target}"),
        ).collect()


def test_stage_filters_raw_values_and_casts_after_null_normalization(spark):
    spec = TableSpec(
        "t",
        "t",
        ["AMOUNT"],
        {"AMOUNT": "A"},
        {"A": None, "Y": YEARS_PLACEHOLDER},
        {"AMOUNT": DecimalType(5, 2)},
    )
    raw_df = create_df(
        spark,
        "A string, Y string",
        ("None", "2023"),
        ("1.5", "2023"),
        (None, "2023"),
        ("2", "2023x"),
    )
    assert to_multiset(spec.stage(raw_df, YearWindow(2022, 2024))) == to_multiset(
        [(None,), (Decimal("1.5"),)]
    )


def test_python_row_predicate_matches_sql_filter(spark, messy_dir):
    def is_rejected_or_late(record):
        has_dates = record["fecha_bd_o"] and record["fecha_doc"]
        return (
            record["estado_env"] == "R"
            or has_dates
            and (record["fecha_bd_o"] - record["fecha_doc"]).days > 30
        )

    assert_df_equal(
        queries.row_predicate_hook(spark, messy_dir, is_rejected_or_late),
        run_duckdb(messy_dir, "FROM troubled_movements"),
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"source": ""},
        {"target": "../elsewhere"},
        {"columns": []},
        {"columns": "A"},
        {"columns": ["A", "a"]},
        {"field_map": {"B": "X"}},
        {"filters": {"A": "x"}},
    ],
)
def test_invalid_spec_is_rejected(wrong):
    with pytest.raises(ValueError):
        TableSpec(**{"source": "t.dbf", "target": "t", "columns": ["A"]} | wrong)


def test_check_specs_rejects_duplicate_targets_and_missing_year_window():
    spec = DBASE_SPECS["certificado"]
    with pytest.raises(ValueError, match="more than one spec"):
        check_specs([spec, spec], YearWindow(2022, 2024))
    with pytest.raises(ValueError, match="needs a year window"):
        check_specs([spec], None)


def test_built_in_specs_match_extract_schemas(spark, data_dir):
    unmapped_column_count = 0
    for name, spec in EXTRACT_SPECS.items():
        read_schema = source_schema(spec)
        assert set(read_schema) <= set(DataFolder(spark, data_dir).extract(name).schema)
        assert len(set(spec.fields)) == len(spec.columns)
        unmapped_column_count += len(spec.columns) - len(read_schema)
    assert (
        sum(len(spec.columns) for spec in EXTRACT_SPECS.values()),
        unmapped_column_count,
    ) == (215, 14)


def test_staging_uses_single_scan_with_column_pruning_and_filter_pushdown(
    spark, data_dir
):
    query_plan = plan(DataFolder(spark, data_dir)["certificado"].select("certificado"))
    assert "Exchange" not in query_plan and "Python" not in query_plan
    assert (
        "ReadSchema: struct<ano_eje:string,certificad:string,tipo_certi:string,estado_reg:string>"
        in query_plan
    )
    assert "In(ano_eje" in query_plan.partition("PushedFilters")[2]


def test_configuration_from_yaml_and_json(spark, tmp_path):
    yaml = pytest.importorskip("yaml")
    yaml_text = """
        defaults: {truncate: false}
        tables:
          - key: lines
            source: lines.dbf
            target: staging.expediente_meta
            filters: {ANO_EJE: __YEARS__, SEC_FUNC: null}
            columns: [MONTO_NACIONAL, RATE]
            field_map: {MONTO_NACIONAL: MONTO_NACI}
            types: {RATE: "decimal(9,3)"}
          - {source: notes.dbf, target: notes, columns: [TEXTO], filters: null, field_map: null}
        queries:
          - {table: marts.note_count, query: SELECT count(*) AS n FROM notes}
    """
    (tmp_path / "load.yaml").write_text(yaml_text)
    (tmp_path / "load.json").write_text(json.dumps(yaml.safe_load(yaml_text)))
    config = load_config(tmp_path / "load.yaml")
    lines_spec, notes_spec = config.specs
    assert config == load_config(tmp_path / "load.json")
    assert (config.mode, list(config.queries)) == ("append", ["marts.note_count"])
    assert (lines_spec.name, notes_spec.filters) == ("expediente_meta", {})
    assert lines_spec.types == {
        "MONTO_NACIONAL": DecimalType(19, 2),
        "RATE": DecimalType(9, 3),
    }
    assert lines_spec.allowed_values(YearWindow(2023, 2024)) == {
        "ANO_EJE": ["2023", "2024"],
        "SEC_FUNC": None,
    }


@pytest.mark.parametrize(
    "document",
    [
        None,
        {"tables": [{"source": "t.dbf", "target": "t"}]},
        {
            "tables": [
                {"source": "t.dbf", "target": "t", "columns": ["A"], "filter": {}}
            ]
        },
        {"tables": [], "defaults": {"truncate": "no"}},
    ],
)
def test_invalid_configuration_is_rejected(document):
    with pytest.raises(ValueError):
        parse_config(document)
