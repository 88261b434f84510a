"""End-to-end CLI tests, from a folder of dBase files to a database."""

import json
import re
import shutil
from pathlib import Path

import pytest

from fiscalake.catalog import QUERIES
from fiscalake.cli import main
from fiscalake.folder import DataFolder
from fiscalake.plans.star import MARTS
from fiscalake.sinks.csv import write_csv
from fiscalake.sinks.table import Table
from fiscalake.sources.masters import MASTERS
from fiscalake.staging.tables import KEYS
from tests.dbase import (
    read_archive_as_extracts,
    read_archived_files,
    read_archived_records,
)
from tests.helpers import assert_df_equal, run_duckdb

README = (Path(__file__).parents[1] / "README.md").read_text("utf-8")


def fiscalake(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def files(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("deliveries")
    for file in read_archived_files(data_dir):
        (folder / file["ruta"]).parent.mkdir(parents=True, exist_ok=True)
        (folder / file["ruta"]).write_bytes(file["contenido"])
    return folder


def test_ingest_and_marts_run_separately_with_config_defined_tables(
    spark, data_dir, files, warehouse, tmp_path
):
    config = {
        "tables": [
            {"source": "expediente_nota.dbf", "target": "notas", "columns": ["IMPORTE"]}
        ]
    }
    (tmp_path / "notes.json").write_text(json.dumps(config))
    archive = f"{data_dir}/archivo_dbf.parquet"
    fiscalake(
        "ingest",
        "--archive",
        archive,
        "--warehouse",
        warehouse.path,
        "--years",
        2022,
        2024,
    )
    fiscalake(
        "ingest",
        "--files",
        files,
        "--warehouse",
        warehouse.path,
        "--config",
        tmp_path / "notes.json",
    )
    queries = {
        "counted": "SELECT count(*) AS n FROM notas",
        "doubled": "SELECT 2 * n AS n FROM Counted",
    }
    queries_path = tmp_path / "queries.json"
    queries_path.write_text(
        json.dumps(
            {
                "queries": [
                    {"table": name, "query": sql} for name, sql in queries.items()
                ]
            }
        )
    )
    options = ["--institution", "COLLEGE", "--config", queries_path]
    fiscalake("marts", "--masters", data_dir, "--warehouse", warehouse.path, *options)
    note_count = len(read_archived_records(data_dir, "expediente_nota.dbf"))
    assert (warehouse.read("notas").count(), warehouse.read("doubled").first().n) == (
        note_count,
        2 * note_count,
    )
    assert warehouse.read("dm_area").where("area_display_name = 'COLLEGE'").count() == 1
    extracts = read_archive_as_extracts(data_dir)
    report = "budget_execution_by_area"
    assert_df_equal(
        warehouse.read("dm_certificado"),
        run_duckdb(data_dir, "FROM dm_certificado", extracts),
    )
    assert_df_equal(
        QUERIES[report](spark, str(warehouse.path)),
        run_duckdb(data_dir, f"FROM {report}", extracts),
    )


def test_incomplete_delivery_fails_nightly_run_unless_skipped(
    spark, data_dir, files, warehouse, tmp_path
):
    shutil.copytree(files, tmp_path / "files")
    shutil.copytree(
        min(files.iterdir()),
        tmp_path / "files" / "tonight",
        ignore=lambda *_: ["expediente_meta.dbf"],
    )
    options = [
        "--files",
        tmp_path / "files",
        "--warehouse",
        warehouse.path,
        "--years",
        2022,
        2024,
    ]
    with pytest.raises(
        FileNotFoundError, match="delivery tonight: expediente_meta.dbf missing"
    ):
        fiscalake("nightly", "--masters", data_dir, *options)
    assert warehouse.names() == []
    fiscalake("ingest", "--if-incomplete", "skip", *options)
    assert_df_equal(
        warehouse.read("expediente"),
        run_duckdb(
            data_dir, "FROM staged_expediente", read_archive_as_extracts(data_dir)
        ),
    )


def test_refresh_rebuilds_one_year_of_marts_from_stored_tables(
    spark, messy_dir, warehouse, capsys
):
    for name, df in DataFolder(spark, messy_dir).pick([*KEYS, *MASTERS]).items():
        warehouse.table(name).replace(df)
    for year in (2022, 2023, 2023):
        fiscalake("refresh", year, "--warehouse", warehouse.path)
    for name, year in ((name, plan.year) for name, plan in MARTS.items() if plan.year):
        assert_df_equal(
            warehouse.read(name),
            run_duckdb(messy_dir, f"FROM {name} WHERE {year} < '2024'"),
        )
    fiscalake("status", "--warehouse", warehouse.path)
    stdout = capsys.readouterr().out
    assert "|dm_expediente" in stdout and stdout.count("unused: ") == 3


def test_stream_resumes_from_its_location(spark, messy_dir, tmp_path):
    stream_args = [
        "stream",
        "stream_certified_totals",
        "--data",
        messy_dir,
        "--years",
        2022,
        2024,
    ]
    for _ in range(2):
        fiscalake(
            *stream_args,
            "--location",
            tmp_path / "stream",
            "--table",
            tmp_path / "totals",
        )
    fiscalake("snapshot", tmp_path / "stream", "--table", tmp_path / "snapshot")
    assert_df_equal(
        Table(spark, tmp_path / "snapshot").read(),
        run_duckdb(messy_dir, "FROM certified_totals"),
    )
    assert_df_equal(
        Table(spark, tmp_path / "totals").read(),
        run_duckdb(messy_dir, "FROM certified_totals"),
    )


def test_reversed_year_range_fails_before_any_write(spark, data_dir, files, tmp_path):
    with pytest.raises(ValueError, match="reversed"):
        fiscalake(
            "nightly",
            "--files",
            files,
            "--masters",
            data_dir,
            "--warehouse",
            tmp_path,
            "--years",
            2024,
            2022,
        )
    assert not list(tmp_path.iterdir())


def test_list_prints_query_descriptions(capsys):
    fiscalake("list")
    assert "What is left of each certificate" in capsys.readouterr().out


def test_readme_python_examples_run(spark, data_dir, files, warehouse):
    examples = "".join(re.findall(r"```python\n(.*?)```", README, re.DOTALL))
    for name, folder in {
        "extracts": data_dir,
        "deliveries": files,
        "warehouse": warehouse.path,
    }.items():
        examples = examples.replace(f"/data/{name}", str(folder))
    exec(examples, {})
    assert warehouse.read("notas").where("texto IS NOT NULL").count() > 0


def test_readme_lists_every_job():
    jobs = {
        name for name, query in QUERIES.items() if query.__module__.endswith(".queries")
    }
    assert jobs - {f"ingest_{table}" for table in KEYS} <= set(
        re.findall(r"`(\w+)`", README)
    )


def test_builds_marts_from_master_dumps_without_source_database(
    spark, messy_dir, warehouse, tmp_path
):
    for name in MASTERS:
        write_csv(DataFolder(spark, messy_dir)[name], str(tmp_path / "dumps" / name))
    queries = [
        {"table": "own.lines", "query": "FROM hechos_pim"},
        {"table": "copy", "query": "FROM lines"},
    ]
    (tmp_path / "own.json").write_text(
        json.dumps({"defaults": {"search_path": ["own"]}, "queries": queries})
    )
    fiscalake("masters", "--dumps", tmp_path / "dumps", "--warehouse", warehouse.path)
    options = [
        "--warehouse",
        warehouse.path,
        "--config",
        tmp_path / "own.json",
        "--years",
        2022,
        2024,
    ]
    fiscalake(
        "nightly",
        "--archive",
        f"{messy_dir}/archivo_dbf.parquet",
        "--if-incomplete",
        "load",
        *options,
    )
    assert_df_equal(warehouse.read("copy"), run_duckdb(messy_dir, "FROM hechos_pim"))
