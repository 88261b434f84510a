"""Tests for reading dBase files from an archive table and from folders. All file contents are synthetic."""

import math
import struct
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscalake.audits import files as file_audits
from fiscalake.audits.queries import dbf_schema_drift, inbox_status
from fiscalake.sources import queries
from fiscalake.sources.dbf import DbfArchive, DbfFolder, read_dbf
from fiscalake.sources.dbf.decode import ORIGIN_COLUMNS, decode_field
from fiscalake.sources.dbf.deliveries import ARCHIVE_SCHEMA
from fiscalake.staging.tables import DBASE_SPECS
from tests import helpers
from tests.dbase import (
    Field,
    read_archived_files,
    read_archived_records,
    build_dbf_bytes,
    get_file_statuses,
    build_memo_bytes,
    read_fields,
)
from tests.helpers import to_multiset, create_df

CODE = Field("CODE", "C", 4)
NOTE = Field("NOTE", "M", 4)


@pytest.fixture(params=["archive", "folder"])
def deliver(request, spark, tmp_path):
    """Return a factory that builds a `DbfArchive` or `DbfFolder` from `{"<delivery>/<name>": content}`."""

    def create_archive(files):
        rows = [
            (path, int(path.split("/")[0]), path.split("/")[-1], content)
            for path, content in files.items()
        ]
        return DbfArchive.of(create_df(spark, ARCHIVE_SCHEMA, *rows))

    def create_folder(files):
        for path, content in files.items():
            (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / path).write_bytes(content)
        return DbfFolder(spark, tmp_path)

    return create_archive if request.param == "archive" else create_folder


def decode_cells(kind, cells, target_type, decimals=0, code_page="cp1252"):
    field_bytes = np.frombuffer(b"".join(cells), np.uint8).reshape(len(cells), -1)
    return decode_field(
        field_bytes, {"kind": kind, "decimals": decimals}, target_type, code_page
    ).to_pylist()


def test_infers_schema_from_file_header(deliver):
    content = (
        bytes.fromhex(
            "037c0101 03000000 8100 1300"
            + "00" * 20
            + "4e414d45000000000000 00 43 00000000 04 00"
            + "00" * 14
            + "414d4f554e5400000000 00 4e 00000000 06 02"
            + "00" * 14
            + "44415900000000000000 00 44 00000000 08 00"
            + "00" * 14
            + "0d"
        )
        + b" \xd1u\x80  -1.5020240229"
        + b"*gone  9.0020240101"
        + b"  \x81\x00       00000000"
        + b"\x1a"
    )
    records_df = read_dbf(deliver({"1/t.dbf": content}), "t.dbf")
    assert records_df.dtypes[3:] == [
        ("NAME", "string"),
        ("AMOUNT", "decimal(8,2)"),
        ("DAY", "date"),
    ]
    assert to_multiset(records_df.drop("_delivery")) == to_multiset(
        [
            ("1/t.dbf", 1, "Ñu€", Decimal("-1.50"), date(2024, 2, 29)),
            ("1/t.dbf", 3, " �", None, None),
        ]
    )


@pytest.mark.parametrize(
    "kind, cells, wanted, expected",
    [
        (
            "C",
            [b"None", b"    ", b" a\t ", b"a\0b\0"],
            pa.string(),
            ["None", "", " a\t", "a\0b"],
        ),
        ("C", [b" 1.5", b"    "], pa.decimal128(19, 2), [Decimal("1.5"), None]),
        (
            "N",
            [b"  .5", b"-0.0", b"7   ", b"\0\0\0\0"],
            pa.decimal128(19, 2),
            [Decimal("0.5"), 0, 7, None],
        ),
        (
            "N",
            [b"99999999999999999.99"],
            pa.decimal128(19, 2),
            [Decimal("99999999999999999.99")],
        ),
        ("N", [b"2023"], pa.string(), ["2023"]),
        ("F", [b" 1.5E+2"], pa.decimal128(10, 4), [150]),
        (
            "L",
            [bytes([flag]) for flag in b"TtYyFfNn? "],
            pa.bool_(),
            [True] * 4 + [False] * 4 + [None] * 2,
        ),
        (
            "I",
            [struct.pack("<i", -(2**31)), b"    "],
            pa.int32(),
            [-(2**31), 0x20202020],
        ),
        (
            "Y",
            [struct.pack("<q", -(2**63))],
            pa.decimal128(19, 4),
            [Decimal("-922337203685477.5808")],
        ),
        (
            "B",
            [struct.pack("<d", 5e-324), struct.pack("<d", -math.inf)],
            pa.float64(),
            [5e-324, -math.inf],
        ),
        (
            "T",
            [struct.pack("<II", 2440587, 86_399_999), struct.pack("<II", 0, 5)],
            pa.timestamp("us"),
            [datetime(1969, 12, 31, 23, 59, 59, 999_000), None],
        ),
        ("M", [b"        12", b" " * 10], pa.int64(), [12, None]),
    ],
)
def test_decodes_field_values(kind, cells, wanted, expected):
    assert decode_cells(kind, cells, wanted) == expected


@pytest.mark.parametrize(
    "kind, cell, wanted",
    [
        ("N", b"1 2", pa.decimal128(19, 2)),
        ("N", b"1\xd12", pa.decimal128(19, 2)),
        ("N", b"1.234", pa.decimal128(19, 2)),
        ("N", b"123456", pa.decimal128(6, 2)),
        ("D", b"20230229", pa.date32()),
        ("D", b"2023 1 1", pa.date32()),
        ("L", b"x", pa.bool_()),
        ("G", b"x", pa.string()),
    ],
)
def test_unparseable_value_raises(kind, cell, wanted):
    with pytest.raises(ValueError):
        decode_cells(kind, [cell], wanted)


@settings(database=None, deadline=None)
@given(
    st.lists(st.binary(min_size=5, max_size=5), min_size=1),
    st.sampled_from(["cp1252", "cp850"]),
)
def test_decoding_arbitrary_bytes_matches_python_codec(cells, code_page):
    expected = [cell.rstrip(b" \0").decode(code_page, "replace") for cell in cells]
    assert decode_cells("C", cells, pa.string(), code_page=code_page) == expected


def test_handles_missing_added_reordered_and_widened_fields(deliver):
    amount_field = Field("AMOUNT", "N", 6, 2)
    deliveries = deliver(
        {
            "1/t.dbf": build_dbf_bytes([CODE, amount_field], [("a", 1)]),
            "2/t.dbf": build_dbf_bytes(
                [amount_field._replace(width=9), Field("MORE", "C", 1), CODE],
                [(2, "x", "b")],
                foxpro=True,
            ),
            "3/t.dbf": build_dbf_bytes([CODE], [("c",)]),
            "4/t.dbf": build_dbf_bytes([CODE], []),
            "4/other.dbf": b"not read",
        }
    )
    records_df = read_dbf(
        deliveries, "t.dbf", "CODE string, AMOUNT decimal(19,2), code2 string"
    ).drop(*ORIGIN_COLUMNS)
    assert to_multiset(records_df) == to_multiset(
        [("a", 1, None), ("b", 2, None), ("c", None, None)]
    )


@pytest.mark.parametrize("block_bytes", [1, 64, 1 << 20])
def test_result_is_independent_of_block_size(deliver, block_bytes):
    content = build_dbf_bytes(
        [CODE], [(str(number),) for number in range(100)], deleted={0, 12, 99}
    )
    deliveries = deliver({"1/t.dbf": content + b"bytes past the last record"})
    records_df = read_dbf(deliveries, "t.dbf", "CODE string", block_bytes=block_bytes)
    assert to_multiset(records_df.select("_record_no", "CODE")) == to_multiset(
        [(n + 1, str(n)) for n in range(1, 99) if n != 12]
    )
    assert file_audits.dbf_file_audit(deliveries, block_bytes).first()[2:] == (
        "ok",
        100,
        97,
        3,
    )


def test_large_file_is_split_across_tasks(spark, deliver, monkeypatch):
    monkeypatch.setattr("fiscalake.sources.dbf.deliveries.TASK_BYTES", 1000)
    deliveries = deliver({"1/t.dbf": build_dbf_bytes([CODE], [("abcd",)] * 2000)})
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        records_df = read_dbf(deliveries, "t.dbf", "CODE string", block_bytes=100)
        partition_counts = records_df.groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in partition_counts) == 2000
    assert len(partition_counts) >= min(4, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("schema", [None, "CODE string"])
def test_only_large_archive_files_are_shuffled(spark, monkeypatch, schema):
    monkeypatch.setattr("fiscalake.sources.dbf.deliveries.TASK_BYTES", 1000)
    record_counts = {"small": 100, "large": 2000}
    files = [
        (path, 1, "t.dbf", build_dbf_bytes([CODE], [("abcd",)] * count))
        for path, count in record_counts.items()
    ]
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        records_df = read_dbf(
            DbfArchive.of(create_df(spark, ARCHIVE_SCHEMA, *files)),
            "t.dbf",
            schema,
            block_bytes=100,
        )
        partition_ids_df = records_df.select("_file", F.spark_partition_id())
        partition_counts = to_multiset(partition_ids_df)
    assert (
        sum(
            helpers.get_plan_metrics(
                partition_ids_df, "Exchange", "shuffleRecordsWritten"
            )
        )
        == 2000 // 20
    )
    assert Counter(path for path, _ in partition_counts.elements()) == record_counts
    tasks_per_file = Counter(path for path, _ in partition_counts)
    assert tasks_per_file["small"] == 1 < tasks_per_file["large"]


@pytest.mark.parametrize("schema", [None, "CODE string"])
def test_missing_file_raises(deliver, schema):
    with pytest.raises(FileNotFoundError, match="t.dbf"):
        read_dbf(deliver({"1/T.DBF": build_dbf_bytes([CODE], [])}), "t.dbf", schema)


@pytest.mark.parametrize(
    "schema, kept", [(None, 0), (None, -2), ("CODE string", 40), ("CODE string", -2)]
)
def test_truncated_file_raises(deliver, schema, kept):
    valid_content = build_dbf_bytes([CODE], [("a",), ("b",)])
    with pytest.raises(Exception, match="damaged dBase file 2/t.dbf"):
        read_dbf(
            deliver({"1/t.dbf": valid_content, "2/t.dbf": valid_content[:kept]}),
            "t.dbf",
            schema,
        ).collect()


def test_file_shrinking_during_run_raises(spark, tmp_path):
    (tmp_path / "t.dbf").write_bytes(
        build_dbf_bytes([CODE], [("a",), ("b",)], foxpro=True)
    )
    records_df = read_dbf(DbfFolder(spark, tmp_path), "t.dbf")
    (tmp_path / "t.dbf").write_bytes(build_dbf_bytes([CODE], [("a",)], foxpro=True))
    with pytest.raises(Exception, match="t.dbf has shrunk"):
        records_df.collect()


def test_file_audit_validates_arbitrary_bytes_against_header(deliver):
    rng = Random(4)
    valid_content = build_dbf_bytes([CODE], [("a",)] * 9, deleted={2, 8})
    contents = [valid_content[:size] for size in range(len(valid_content) + 1)] + [
        rng.randbytes(size) for size in range(0, 900, 9)
    ]
    for _ in range(100):
        header_prefix = struct.pack(
            "<4xIHH", rng.randrange(9), rng.randrange(70), rng.randrange(1, 9)
        )
        contents.append(header_prefix + bytes(rng.choices(b"* \xff", k=70)))

    def compute_expected_audit(content: bytes) -> tuple:
        record_count, header_length, record_length = struct.unpack_from(
            "<IHH", content.ljust(12), 4
        )
        if len(content) < max(32, header_length):
            return "no_header", None, None, None
        if len(content) < header_length + record_count * record_length:
            return "cut_short", record_count, None, None
        deleted_count = content[
            header_length : header_length + record_count * record_length : record_length
        ].count(b"*")
        return "ok", record_count, record_count - deleted_count, deleted_count

    files = {f"1/{index}.dbf": content for index, content in enumerate(contents)}
    expected = [
        (path, len(content), *compute_expected_audit(content))
        for path, content in files.items()
    ]
    assert to_multiset(
        file_audits.dbf_file_audit(deliver(files), block_bytes=16)
    ) == to_multiset(expected)


def test_empty_or_fully_deleted_files_return_no_rows_for_any_field_type(deliver):
    widths = {"C": 3, "N": 5, "F": 5, "D": 8, "L": 1, "I": 4, "Y": 8, "B": 8, "T": 8}
    fields = [Field(kind, kind, width) for kind, width in widths.items()]
    files = {
        "1/t.dbf": build_dbf_bytes(fields, []),
        "2/t.dbf": build_dbf_bytes(fields[::-1], [[b"!"] * len(fields)], deleted={0}),
    }
    assert read_dbf(deliver(files), "t.dbf").collect() == []


def test_parse_error_reports_file_and_field(deliver):
    date_field = Field("DAY", "D", 8)
    deliveries = deliver(
        {
            "1/t.dbf": build_dbf_bytes([date_field], [(None,)]),
            "2/t.dbf": build_dbf_bytes([date_field], [(b"20231301",)]),
        }
    )
    with pytest.raises(Exception, match="2/t.dbf: field DAY"):
        read_dbf(deliveries, "t.dbf").collect()


@pytest.mark.parametrize("block_size", [1, 64])
def test_reads_full_memo_text_from_same_delivery(deliver, block_size):
    texts = [b" padded \r\n", bytes(range(256)) * 40, b"\x81\x80", b""]
    memo, blocks = build_memo_bytes(texts, block_size)
    pointers = [struct.pack("<I", block) for block in [*blocks, 0]]
    other_memo, (other_block,) = build_memo_bytes([b"other"], 512)
    deliveries = deliver(
        {
            "1/t.dbf": build_dbf_bytes(
                [NOTE, CODE, Field("SECOND", "M", 4)],
                [(p, "x", pointers[0]) for p in pointers],
            ),
            "1/t.fpt": memo,
            "2/t.dbf": build_dbf_bytes(
                [NOTE._replace(width=10)], [(b"%10d" % other_block,)]
            ),
            "2/t.fpt": other_memo,
        }
    )
    notes = [*(text.decode("cp1252", "replace") for text in texts), None]
    expected = [
        (record_no, note, "x", notes[0]) for record_no, note in enumerate(notes, 1)
    ] + [(1, "other", None, None)]
    assert to_multiset(
        read_dbf(deliveries, "t.dbf").select("_record_no", "NOTE", "CODE", "SECOND")
    ) == to_multiset(expected)


def test_reads_memo_file_from_same_directory_as_table(deliver):
    files = {}
    for unit in ("north", "south"):
        files[f"1/{unit}/t.fpt"], (block,) = build_memo_bytes([unit.encode()], 64)
        files[f"1/{unit}/t.dbf"] = build_dbf_bytes(
            [NOTE], [(struct.pack("<I", block),)]
        )
    notes_df = read_dbf(deliver(files), "t.dbf").select("_file", "NOTE")
    assert to_multiset(notes_df) == to_multiset(
        [("1/north/t.dbf", "north"), ("1/south/t.dbf", "south")]
    )


def test_missing_memo_file_raises(deliver):
    content = build_dbf_bytes([NOTE], [])
    with pytest.raises(FileNotFoundError, match="lacks the memo file t.fpt"):
        read_dbf(
            deliver(
                {
                    "1/t.dbf": content,
                    "1/t.fpt": build_memo_bytes([], 64)[0],
                    "2/t.dbf": content,
                }
            ),
            "t.dbf",
        )


def test_truncated_memo_file_raises(deliver):
    memo, (block,) = build_memo_bytes([b"a long note"], 64)
    deliveries = deliver(
        {
            "1/t.dbf": build_dbf_bytes([NOTE], [(struct.pack("<I", block),)]),
            "1/t.fpt": memo[:-1],
        }
    )
    with pytest.raises(Exception, match="outside its memo file"):
        read_dbf(deliveries, "t.dbf").collect()


def test_undeclared_memo_field_raises(deliver):
    with pytest.raises(Exception, match="memo_fields"):
        read_dbf(
            deliver({"1/t.dbf": build_dbf_bytes([NOTE], [(bytes(4),)])}),
            "t.dbf",
            "NOTE string",
        ).collect()


@pytest.mark.parametrize(
    "query, name",
    [
        (queries.dbf_scan, "certificado_fase.dbf"),
        (queries.dbf_scan_binary_types, queries.NOTES_FILE),
        (queries.dbf_scan_memo, queries.NOTES_FILE),
    ],
)
def test_scan_matches_reference_reader(spark, large_dir, query, name):
    scanned_df = query(spark, large_dir)
    columns = scanned_df.columns
    assert to_multiset(scanned_df) == to_multiset(
        [
            tuple(map(record.get, columns))
            for record in read_archived_records(large_dir, name)
        ]
    )


@pytest.mark.parametrize("folder", ["large_dir", "messy_dir"])
def test_schema_drift_matches_per_file_comparison(spark, request, folder):
    folder = request.getfixturevalue(folder)
    findings = Counter()
    file_counts = Counter()
    for file in read_archived_files(folder):
        if spec := DBASE_SPECS.get(file["nombre"].removesuffix(".dbf")):
            spec_fields, file_fields = set(spec.fields), {
                field.name for field in read_fields(file["contenido"])
            }
            findings.update(
                (spec.name, name, "missing" if name in spec_fields else "unused")
                for name in spec_fields ^ file_fields
            )
            file_counts[spec.name] += 1
    expected = [
        (*finding, count, file_counts[finding[0]])
        for finding, count in findings.items()
    ]
    assert to_multiset(dbf_schema_drift(spark, folder)) == to_multiset(expected)


def test_archive_of_small_files_is_not_copied_or_shuffled(spark, data_dir):
    deliveries = DbfArchive.of(spark.read.parquet(f"{data_dir}/archivo_dbf.parquet"))
    records_df = read_dbf(deliveries, "certificado.dbf")
    assert (
        "Exchange" not in helpers.plan(records_df)
        and "contenido" not in deliveries.listing.columns
    )
    assert [file.rpartition("/")[2] for file in records_df.inputFiles()] == [
        "archivo_dbf.parquet"
    ]


def test_reads_same_field_as_char_varchar_dbt_memo_or_fpt_memo(deliver):
    long_text = bytes(range(32, 256)) * 90
    dbt_memo = (
        bytes(512)
        + b" short\r\n\x1a\x1a".ljust(512)
        + b"\x1a".ljust(512)
        + long_text
        + b"\x1a"
    )
    fpt_memo, (block,) = build_memo_bytes([b"fox\x1apro"], 64)
    varchar_fields = [
        CODE._replace(kind="V"),
        Field("NOTE", "V", 4),
        Field("_NullFlags", "0", 1),
    ]
    pointers = [(b"%10s" % block_no,) for block_no in (b"1", b"2", b"3", b"0", b"")]
    files = {
        "1/t.dbf": build_dbf_bytes([Field("NOTE", "C", 6)], [("plain",)]),
        "2/t.dbf": build_dbf_bytes(
            varchar_fields,
            [
                (b"abc\1", b"full", b"\1"),
                ("x", b"\xd1 z\2", b"\2"),
                ("x", b"old\0", b"\2"),
            ],
        ),
        "3/t.dbf": b"\x83" + build_dbf_bytes([NOTE._replace(width=10)], pointers)[1:],
        "3/t.dbt": dbt_memo,
        "4/t.dbf": build_dbf_bytes([NOTE], [(struct.pack("<I", block),)], foxpro=True),
        "4/t.fpt": fpt_memo,
    }
    rows = read_dbf(deliver(files), "t.dbf").sort("_file", "_record_no").collect()
    assert "_NullFlags" not in rows[0]
    expected_memos = [
        " short\r\n",
        "",
        long_text.decode("cp1252", "replace"),
        None,
        None,
        "fox\x1apro",
    ]
    assert [row.NOTE for row in rows] == ["plain", "full", "Ñ", "", *expected_memos]


def test_nullable_field_is_null_when_flag_bit_is_set(deliver):
    fields = [CODE, Field("NOTE", "V", 3), Field("_NullFlags", "0", 1)]
    content = bytearray(
        build_dbf_bytes(fields, [("gone", b"abc", b"\1"), ("here", b"ab\1", b"\2")])
    )
    content[32 + 18] = 2
    records_df = read_dbf(deliver({"1/t.dbf": bytes(content)}), "t.dbf").drop(
        *ORIGIN_COLUMNS
    )
    assert to_multiset(records_df) == to_multiset([(None, "abc"), ("here", "a")])


def test_unsupported_field_type_raises_only_when_selected(deliver):
    deliveries = deliver(
        {"1/t.dbf": build_dbf_bytes([CODE, Field("PHOTO", "G", 4)], [("a", "b")])}
    )
    assert read_dbf(deliveries, "t.dbf", "CODE string").first().CODE == "a"
    with pytest.raises(ValueError, match="PHOTO: fields of type 'G'"):
        read_dbf(deliveries, "t.dbf")


def test_inbox_status_and_scan_match_reference_reader(spark, large_dir):
    files = read_archived_files(large_dir, "buzon_dbf")
    statuses = get_file_statuses(files)
    assert len(set(statuses.values())) == 5
    assert to_multiset(inbox_status(spark, large_dir)) == to_multiset(
        [(*file_key, status) for file_key, status in statuses.items()]
    )

    valid_files = [
        file
        for file in files
        if statuses[file["entrega"], "certificado_fase.dbf"] == "ok"
    ]
    scanned_df = queries.dbf_scan_dialects(spark, large_dir)
    records = read_archived_records(valid_files, "certificado_fase.dbf")
    columns = scanned_df.columns
    assert to_multiset(scanned_df) == to_multiset(
        [tuple(map(record.get, columns)) for record in records]
    )
