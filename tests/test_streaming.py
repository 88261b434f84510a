"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

import os
import shutil
import time
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fiscalake import folder
from fiscalake.folder import DEFAULT_YEARS, DataFolder
from fiscalake.operators.filters import YearWindow
from fiscalake.session import run_concurrently
from fiscalake.sinks.keyed import KeyedTable
from fiscalake.sinks.table import Table
from fiscalake.sources.dbf import DbfArchive
from fiscalake.staging.tables import DBASE_SPECS, source_schema
from fiscalake.streaming import queries, running, totals
from fiscalake.streaming.staging import ingest_arriving_files
from tests.dbase import Field, read_archived_records, build_dbf_bytes
from tests.helpers import (
    assert_df_equal,
    to_multiset,
    run_duckdb,
    get_plan_metrics,
    settings,
)

SPENDING_TABLES = [
    "expediente",
    "expediente_fase",
    "expediente_secuencia",
    "expediente_meta",
]

# Each case is (streaming query, extracts read as streams, reference SQL relation for the expected result).
APPEND_STREAM_CASES = [
    (queries.stream_movement_line_match, SPENDING_TABLES[2:], "movement_line_pairs")
]
UPDATE_STREAM_CASES = [
    (queries.stream_monthly_accruals, ["expediente_secuencia"], "monthly_accruals"),
    (queries.stream_certified_totals, ["certificado_secuencia"], "certified_totals"),
    (queries.stream_overspending_alerts, ["expediente_fase"], "overspending_alerts"),
    (queries.stream_spending_mart, SPENDING_TABLES, "dm_expediente"),
]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def simulate_file_arrivals(
    source_dir: str, input_dir: Path, streamed: list[str], parts: int = 3
):
    """Copy static extracts to `input_dir`, then add one random split of each streamed extract per iteration."""
    input_dir.mkdir()
    for extract_path in Path(source_dir).glob("*.parquet"):
        (
            (input_dir / extract_path.name).mkdir()
            if extract_path.stem in streamed
            else shutil.copy(extract_path, input_dir)
        )
    for part in range(parts):
        for name in streamed:
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            shuffled_indices = Random(name).sample(range(len(table)), len(table))
            pq.write_table(
                table.take(shuffled_indices[part::parts]), input_dir / "arriving"
            )
            (input_dir / "arriving").rename(
                input_dir / f"{name}.parquet" / f"{part}.parquet"
            )
        yield part


@pytest.mark.parametrize(
    "stream, streamed, statement", APPEND_STREAM_CASES + UPDATE_STREAM_CASES
)
def test_stream_matches_batch_result_after_each_restart(
    spark, messy_dir, tmp_path, stream, streamed, statement
):
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "stream")
    for _ in simulate_file_arrivals(messy_dir, input_dir, streamed):
        assert_df_equal(
            stream(spark, str(input_dir), location=location),
            run_duckdb(input_dir, f"FROM {statement}"),
        )
    assert_df_equal(
        running.read_live_table(spark, location),
        run_duckdb(messy_dir, f"FROM {statement}"),
    )
    assert_df_equal(
        stream(spark, str(input_dir), location=location),
        run_duckdb(messy_dir, f"FROM {statement}"),
    )


@pytest.mark.parametrize("stream, streamed, statement", UPDATE_STREAM_CASES)
def test_stream_is_exactly_once_on_failure_before_or_after_upsert(
    spark, messy_dir, tmp_path, monkeypatch, stream, streamed, statement
):
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "stream")
    original_upsert = KeyedTable.upsert

    def upsert_with_failure(table, batch_df, batch_id, *args, **kwargs):
        if (batch_id, part) != (1, 1):
            original_upsert(table, batch_df, batch_id, *args, **kwargs)
        if batch_id == part:
            raise ConnectionError("power cut")

    monkeypatch.setattr(KeyedTable, "upsert", upsert_with_failure)
    for part in simulate_file_arrivals(messy_dir, input_dir, streamed):
        with pytest.raises(Exception, match="power cut"):
            stream(spark, str(input_dir), location=location)
    monkeypatch.undo()
    assert_df_equal(
        stream(spark, str(input_dir), location=location),
        run_duckdb(messy_dir, f"FROM {statement}"),
    )


def test_late_file_with_old_modification_time_is_processed(spark, messy_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "stream")
    for part in simulate_file_arrivals(
        messy_dir, input_dir, ["certificado_secuencia"], parts=2
    ):
        mtime = time.time() - part * timedelta(days=400).total_seconds()
        os.utime(
            input_dir / "certificado_secuencia.parquet" / f"{part}.parquet",
            (mtime, mtime),
        )
        totals_df = queries.stream_certified_totals(
            spark, str(input_dir), location=location
        )
    assert_df_equal(totals_df, run_duckdb(messy_dir, "FROM certified_totals"))


def test_restart_rejects_changed_year_window_or_missing_checkpoint(
    spark, messy_dir, tmp_path
):
    queries.stream_certified_totals(spark, messy_dir, location=str(tmp_path / "whole"))
    with pytest.raises(ValueError, match="covers 2022 to 2024"):
        queries.stream_certified_totals(
            spark, messy_dir, YearWindow(2023, 2025), str(tmp_path / "whole")
        )
    shutil.copytree(tmp_path / "whole" / "table", tmp_path / "partial" / "table")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        queries.stream_certified_totals(
            spark, messy_dir, location=str(tmp_path / "partial")
        )


def test_each_dbase_file_is_ingested_exactly_once(spark, messy_dir, tmp_path):
    for _ in simulate_file_arrivals(messy_dir, tmp_path / "inbox", ["archivo_dbf"]):
        result_df = queries.stream_dbf_ingest(
            spark, str(tmp_path / "inbox"), location=str(tmp_path / "stream")
        )
    amounts_by_key = {}
    for record in read_archived_records(messy_dir, "expediente_meta.dbf"):
        if record.get("ano_eje") in ("2022", "2023", "2024"):
            amounts_by_key.setdefault(
                (record["entrega"], record["ano_eje"]), []
            ).append(record.get("monto_naci"))
    non_null_amounts = {
        key: [amount for amount in group if amount is not None]
        for key, group in amounts_by_key.items()
    }
    expected = [
        (
            *key,
            len(group),
            sum(non_null_amounts[key]) if non_null_amounts[key] else None,
        )
        for key, group in amounts_by_key.items()
    ]
    assert expected and to_multiset(result_df) == to_multiset(expected)


def test_dbase_files_are_staged_incrementally_from_directory(spark, tmp_path):
    spec = DBASE_SPECS["expediente"]
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "stream")
    for delivery in ("monday", "tuesday"):
        (input_dir / delivery).mkdir(parents=True)
        (input_dir / delivery / spec.source).write_bytes(
            build_dbf_bytes([Field("ANO_EJE", "C", 4)], [("2023",), ("2019",)])
        )
        (input_dir / delivery / "other.dbf").write_bytes(b"not read")
        files = DbfArchive.arriving_in(spark, input_dir, spec.source)
        staged_df = ingest_arriving_files(
            files, spec, source_schema(spec), DEFAULT_YEARS, location
        ).finish()
    assert to_multiset(staged_df.select("entrega", "ano_eje")) == to_multiset(
        [("monday", "2023"), ("tuesday", "2023")]
    )


@pytest.mark.parametrize(
    "stream, streamed, statement", APPEND_STREAM_CASES + UPDATE_STREAM_CASES
)
def test_stream_without_input_files_returns_empty_table(
    spark, empty_dir, tmp_path, stream, streamed, statement
):
    list(simulate_file_arrivals(empty_dir, tmp_path / "inbox", streamed, parts=0))
    assert_df_equal(
        stream(spark, str(tmp_path / "inbox")),
        run_duckdb(empty_dir, f"FROM {statement}"),
    )


def test_active_stream_output_is_readable_between_batches(spark, messy_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    arrivals = simulate_file_arrivals(
        messy_dir, input_dir, ["expediente_secuencia"], parts=2
    )
    next(arrivals)
    movements_df = DataFolder(spark, input_dir).stream("expediente_secuencia")
    live_table = totals.monthly_accruals(
        movements_df, str(tmp_path / "stream"), every="100 milliseconds"
    )
    try:
        for _ in range(2):
            live_table.query.processAllAvailable()
            assert_df_equal(
                live_table.read(), run_duckdb(input_dir, "FROM monthly_accruals")
            )
            next(arrivals, None)
    finally:
        live_table.query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("restarts", [True, False])
def test_empty_or_fully_filtered_batch_is_noop_at_any_position(
    spark, messy_dir, tmp_path, monkeypatch, restarts
):
    original_reader = folder.arriving_files
    monkeypatch.setattr(
        folder,
        "arriving_files",
        lambda *args: original_reader(*args).option("maxBytesPerTrigger", 1),
    )

    def check_yearly_batches(stream, streamed, statement):
        input_dir = tmp_path / statement
        location = str(tmp_path / "streams" / statement)
        list(simulate_file_arrivals(messy_dir, input_dir, streamed, parts=0))
        for step, years in enumerate(
            [["none"], ["2022"], ["2025"], ["2023", "2024"], ["2021"]]
        ):
            for name in streamed:
                table = pq.read_table(f"{messy_dir}/{name}.parquet")
                file_path = input_dir / f"{name}.parquet" / f"{step}.parquet"
                pq.write_table(table.filter(pc.field("ano_eje").isin(years)), file_path)
                os.utime(file_path, (time.time() + step,) * 2)
            if restarts or step == 4:
                assert_df_equal(
                    stream(spark, str(input_dir), location=location),
                    run_duckdb(input_dir, f"FROM {statement}"),
                )

    run_concurrently(
        spark,
        [
            partial(check_yearly_batches, *case)
            for case in APPEND_STREAM_CASES + UPDATE_STREAM_CASES
        ],
    )


def test_empty_dbase_delivery_is_noop(spark, messy_dir, empty_dir, tmp_path):
    archive_dir = tmp_path / "inbox" / "archivo_dbf.parquet"
    results = []
    archive_dir.mkdir(parents=True)
    for step, source_dir in enumerate([empty_dir, messy_dir, empty_dir]):
        shutil.copy(
            f"{source_dir}/archivo_dbf.parquet", archive_dir / f"{step}.parquet"
        )
        results.append(
            to_multiset(
                queries.stream_dbf_ingest(
                    spark, str(archive_dir.parent), location=str(tmp_path / "stream")
                )
            )
        )
    assert not results[0] and results[1] and results[1] == results[2]


def test_single_certificate_lookup_scans_small_fraction_of_history(
    spark, large_dir, tmp_path
):
    with settings(spark, {"parquet.page.row.count.limit": "100"}):
        totals_df = queries.stream_certified_totals(
            spark, large_dir, location=str(tmp_path)
        )
    history_df = Table(spark, tmp_path / "history").read()
    certificate_df = totals_df.orderBy("certificado").offset(500).limit(1)
    matched_df = running.filter_by_keys(
        history_df,
        spark.createDataFrame(certificate_df.select(*totals_df.columns[:3]).toArrow()),
    )
    assert (
        0
        < len(matched_df.collect())
        <= sum(get_plan_metrics(matched_df, "Scan parquet", "numOutputRows"))
        < 0.05 * history_df.count()
    )


def test_shard_count_is_persisted_and_enforced_on_restart(spark, messy_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "stream")
    for _, num_shards in zip(
        simulate_file_arrivals(messy_dir, input_dir, SPENDING_TABLES[2:], parts=2),
        [7, None],
    ):
        pairs_df = queries.stream_movement_line_match(
            spark, str(input_dir), location=location, shards=num_shards
        )
    assert_df_equal(pairs_df, run_duckdb(messy_dir, "FROM movement_line_pairs"))
    with pytest.raises(ValueError, match="has 7 shards"):
        queries.stream_movement_line_match(
            spark, str(input_dir), location=location, shards=4
        )
