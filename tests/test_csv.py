"""Tests for reading and writing bulk-load CSV. The edge-case values and malformed files are synthetic."""

import csv
import io
import random
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.types import StructType

from fiscalake.folder import DataFolder
from fiscalake.functions.money import AMOUNT
from fiscalake.jobs.masters import ingest_masters
from fiscalake.sinks.csv import write_csv
from fiscalake.sources.csv import read_csv, read_csv_records
from fiscalake.sources.masters import MASTERS
from tests.helpers import (
    assert_df_equal,
    to_multiset,
    run_duckdb,
    create_df,
    get_plan_metrics,
    settings,
)

SCHEMA = StructType().add("text", "string").add("amount", AMOUNT)

# Maps each input value to its expected CSV representation.
CSV_ESCAPE_CASES = {
    'a,"b"': '"a,""b"""',
    '"': '""""',
    " padded\t": " padded\t",
    "two\nlines": '"two\nlines"',
    "cr\rlf\r\n": '"cr\rlf\r\n"',
    "#año\\": "#año\\",
    "007": "007",
    "text,amount\n": '"text,amount\n"',
    "long " * 50_000: "long " * 50_000,
    None: "\\N",
}


@pytest.fixture(
    autouse=True, params=[1 << 20, 0], ids=["whole files", "block by block"]
)
def either_way_of_reading(request, spark, monkeypatch):
    monkeypatch.setattr("fiscalake.sources.csv.WHOLE_FILE_BYTES", request.param)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        yield


def test_values_round_trip_with_minimal_quoting(spark, tmp_path):
    rows = [(text, Decimal("-0.50")) for text in CSV_ESCAPE_CASES]
    folder = tmp_path / "out"
    assert write_csv(
        create_df(spark, SCHEMA, *rows).coalesce(1), str(folder), records_per_file=4
    ).rows == len(rows)
    assert [
        file.read_bytes().startswith(b"text,amount\n") for file in folder.glob("*.csv")
    ] == [True] * 3
    assert to_multiset(read_csv_records(spark, str(folder))) == to_multiset(
        [(f"{escaped},-0.50",) for escaped in CSV_ESCAPE_CASES.values()]
    )
    assert to_multiset(read_csv(spark, str(folder), SCHEMA)) == to_multiset(rows)


def test_special_character_combinations_round_trip(spark, tmp_path):
    alphabet = " \t\r\n\0\",\\N#'\x1a\x85\ufeff\ufffd"
    texts = {
        "".join(chars) for size in (1, 2, 3) for chars in product(alphabet, repeat=size)
    } - {"\\N"}
    schema = StructType().add("first", "string").add("last", "string")
    rows = [(text, text) for text in texts]
    write_csv(create_df(spark, schema, *rows), str(tmp_path / "out"))
    escaped_texts = (
        '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text
        for text in texts
    )
    assert to_multiset(read_csv_records(spark, str(tmp_path / "out"))) == to_multiset(
        [(f"{text},{text}",) for text in escaped_texts]
    )
    assert to_multiset(read_csv(spark, str(tmp_path / "out"), schema)) == to_multiset(
        rows
    )


def test_shuffles_only_records_spanning_block_boundaries(spark, tmp_path):
    rows = [
        ('a "line"\n' * (5_000 if i == 700 else i % 7) + "end", i) for i in range(2_000)
    ]
    content = "text,amount\n" + "".join(
        '"{}",{}\n'.format(text.replace('"', '""'), amount) for text, amount in rows
    )
    (tmp_path / "good.csv").write_text(content)
    (tmp_path / "bad.csv").write_text(content + "alone\n")
    result_df = read_csv(spark, str(tmp_path / "good.csv"), SCHEMA)
    assert to_multiset(result_df) == to_multiset(rows)
    assert (
        max(get_plan_metrics(result_df, "Exchange", "shuffleRecordsWritten"), default=0)
        <= 2 * len(content) / 16_384
    )
    with pytest.raises(Exception, match="record 2001: not a valid record"):
        read_csv(spark, str(tmp_path / "bad.csv"), SCHEMA).collect()


def test_reads_large_export_with_minimal_shuffle(spark, large_dir, tmp_path):
    phases_df = DataFolder(spark, large_dir)["certificado_fase"].where(
        "ano_eje = '2023'"
    )
    rows_written = write_csv(phases_df, str(tmp_path / "out")).rows
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("out/*.csv"))
    records_df = read_csv_records(spark, str(tmp_path / "out"))
    assert to_multiset(records_df) == to_multiset(
        run_duckdb(large_dir, "FROM csv_export WHERE record LIKE '2023,%'")
    )
    assert (
        sum(get_plan_metrics(records_df, "Exchange", "dataSize")) < 0.02 * total_bytes
    )
    assert (
        sum(get_plan_metrics(records_df, "Scan text", "numOutputRows"))
        < 1.5 * rows_written
    )


def test_reads_mixed_line_endings_within_and_across_files(spark, tmp_path):
    rng, expected = random.Random(0), []
    schema = StructType().add("first", "string").add("last", "string")
    styles = [
        ["\n"],
        ["\r\n"],
        ["\r"],
        ["\n", "\r\n", "\r"],
        ["\r"] * 9 + ["\r\n", "\n"],
    ]
    for file_index, (line_endings, final_ending) in enumerate(
        product(styles, ["", "\n", "\r\n", "\r"])
    ):
        texts = (
            "".join(rng.choices('añ ,"\r\n', k=rng.choice([0, 1, 2, 9, 60])))
            for _ in range(200)
        )
        values = [
            '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text
            for text in texts
        ]
        content = "".join(
            f"{rng.choice(line_endings)}{first},{last}"
            for first, last in zip(values[::2], values[1::2])
        )
        (tmp_path / f"part [{file_index}] 100%.csv").write_bytes(
            f"first,last{content}{final_ending}".encode()
        )
        expected += map(
            tuple, list(csv.reader(io.StringIO(f"first,last{content}", newline="")))[1:]
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert len(expected) == 2_000 and to_multiset(
            read_csv(spark, str(tmp_path), schema)
        ) == to_multiset(expected)


@pytest.mark.parametrize(
    "closing, complaint",
    [("", "a quote is never closed"), ('b",2\n', "it has 80011 bytes")],
)
def test_stray_quotes_in_large_file_fail_before_records_are_assembled(
    spark, tmp_path, monkeypatch, closing, complaint
):
    monkeypatch.setattr("fiscalake.sources.csv.WHOLE_FILE_BYTES", 1_000)
    monkeypatch.setattr("fiscalake.sources.csv_blocks.MAX_RECORD_BYTES", 50_000)
    (tmp_path / "part.csv").write_text(
        'text,amount\na,1\n"stray\n' + "a,1\n" * 20_000 + closing
    )
    with pytest.raises(
        ValueError, match=f"part.csv, record 2: not a valid record: {complaint}"
    ):
        read_csv(spark, str(tmp_path), SCHEMA)


def write_csv_extract(folder, name: str, table, line_ending: str) -> None:
    rows = zip(
        *(
            ["\\N" if value is None else value for value in column.to_pylist()]
            for column in table.columns
        )
    )
    with open(folder / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_ending).writerows(
            [table.column_names, *rows]
        )


def test_ingested_master_dumps_match_sources_and_feed_marts(
    spark, messy_dir, tmp_path, warehouse
):
    sources = {name: run_duckdb(messy_dir, f"FROM {name}") for name in MASTERS}
    for (name, table), line_ending in zip(sources.items(), ["\r\n", "\r", "\n"] * 3):
        write_csv_extract(tmp_path, name, table, line_ending)
    reports = ingest_masters(tmp_path, warehouse)
    assert [(report.table, report.rows) for report in reports] == [
        (name, len(t)) for name, t in sources.items()
    ]
    for name, table in sources.items():
        rows = [
            tuple(None if value == "\\N" else value for value in row.values())
            for row in table.to_pylist()
        ]
        assert to_multiset(warehouse.read(name)) == to_multiset(rows)
    assert_df_equal(
        DataFolder(spark, str(warehouse.path))["hechos_pim"],
        run_duckdb(messy_dir, "FROM hechos_pim"),
    )


@pytest.mark.parametrize(
    "content, complaint",
    [
        (None, "no dump of"),
        ("", "no CSV file"),
        ("id_meta_institucional,nomb_met_ins\r1,a\rtwo,b", "not a valid"),
    ],
)
def test_missing_or_malformed_dump_fails_run_and_preserves_existing_rows(
    spark, tmp_path, warehouse, content, complaint
):
    names = ["meta_institucional", "memo_requerimiento"]
    warehouse.table(names[0]).replace(
        create_df(spark, MASTERS[names[0]].columns, (0, "old"))
    )
    write_csv(
        create_df(spark, MASTERS[names[1]].columns, (1, 2023, None)),
        str(tmp_path / names[1]),
    )
    if content is not None:
        (tmp_path / f"{names[0]}.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        ingest_masters(tmp_path, warehouse, names)
    assert [to_multiset(warehouse.read(name)) for name in names] == [
        to_multiset([(0, "old")]),
        to_multiset([(1, 2023, None)]),
    ]


def test_export_never_overwrites(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_csv(create_df(spark, SCHEMA), str(tmp_path))


@pytest.mark.parametrize(
    "content",
    [
        "text,amount\na,1\nb,one\n",
        'text,amount\na,"1,5"\n',
        "text,amount\na\n",
        "text,amount\na,1,2\n",
        'text,amount\n"a"b,1\n',
        "amount,text\n1,2\n",
        "text,amount\na,1\n\nb,2\n",
        "text,amount\na,\n",
        'text,amount\na,"\\N"\n',
        'text,amount\na"b",1\n',
    ],
)
def test_single_malformed_record_fails_load(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match="not a valid|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_unclosed_quote_fails_load_and_preserves_existing_rows(
    spark, tmp_path, warehouse
):
    schema = StructType().add("code", "string").add("text", "string")
    (tmp_path / "part.csv").write_text('code,text\n1,"open\n2,b\n3,c\n')
    warehouse.table("t").replace(create_df(spark, schema, ("0", "old")))
    with pytest.raises(Exception, match="part.csv, record 1: not a valid record"):
        warehouse.table("t").replace(
            read_csv(spark, str(tmp_path / "part.csv"), schema)
        )
    assert to_multiset(warehouse.read("t")) == to_multiset([("0", "old")])


def test_only_unquoted_null_marker_is_null_and_trailing_newline_is_optional(
    spark, tmp_path
):
    (tmp_path / "part.csv").write_text(
        '﻿"TEXT",amount\n,1\n"",2\n"\\N",3\n\\N,\\N', "utf-8"
    )
    assert to_multiset(read_csv(spark, str(tmp_path), SCHEMA)) == to_multiset(
        [("", 1), ("", 2), ("\\N", 3), (None, None)]
    )
