"""Generate a small synthetic data folder with far more data quality issues than real data.

Values are drawn from low-cardinality domains to produce duplicate and colliding keys, cyclic references,
and amounts that tie or cancel out. Every column is often null or blank.
"""

from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fiscalake.sources.masters import MASTERS
from fiscalake.staging.tables import EXTRACT_SPECS, source_schema
from tests.dbase import Field, build_dbf_bytes

_EXPEDIENTE_IDS = [f"{number:02d}" for number in range(14)] + ["ñ1", "Z1"]
_CERTIFICATES = [f"{number:02d}" for number in range(12)]
_PHASES = ["1", "1", "2", "2", "3", "10"]
_AREA_IDS = [10383, 10385, 10030, 10468, 11327, 1, 2, 3, 4]
_SOURCE_CODES = ["00", "09", " 09", "88", " 88", "13"]
_CLASSIFIER_CODES = ["K1", "k1", "K2", "K3"]
_DAYS = [
    (2021, 12, 31),
    (2022, 1, 1),
    (2023, 6, 30),
    (2023, 7, 1),
    (2024, 1, 1),
    (2024, 10, 2),
    (2024, 12, 1),
]

_VALUES_BY_COLUMN = {
    "ano_eje": ["2022", "2023", "2024"] * 6
    + ["2021", "2025", "23", "20X3", "2023\n", "2023x"],
    "sec_ejec": ["U1", "U1", "U2"],
    "expediente": _EXPEDIENTE_IDS,
    "expedient2": [*_EXPEDIENTE_IDS, *["unknown"] * 30],
    "certificad": _CERTIFICATES,
    "siaf_certificado": _CERTIFICATES,
    "secuencia": _PHASES,
    "secuencia_": [*_PHASES, *["unknown"] * 6],
    "correlativ": ["1", "1", "2"],
    "ciclo": ["G"] * 5 + ["I"],
    "fase": ["C", "D", "D", "D", "G", "P", "R"],
    "cod_doc": ["086", "000", "031"],
    "num_doc": ["f-1", " F-1 ", "F-2", " "],
    "estado_reg": ["A"] * 4 + ["a", "I"],
    "estado_env": ["R", "A"],
    "tipo_certi": ["2"] * 4 + ["1"],
    "cod_error": ["17", "00"],
    "es_comprom": ["S", "N"],
    "moneda": ["S/.", "US$"],
    "mes_ctb": ["01", "02", "07", "12", "13", "1"],
    "ruc": [f"supplier {number}" for number in range(14)],
    "glosa": [
        'a, "b"',
        " padded ",
        "two\nlines",
        "cr\rlf\r\n",
        "año\t\\",
        "#hash",
        "none",
    ],
    "sec_area": ["0000", "0101", "0202"],
    "sec_func": ["F1", "F2", "F3"],
    "fuente_fin": _SOURCE_CODES,
    "siaf_codigo": ["00", "09", "88"],
    "id_clasifi": [*_CLASSIFIER_CODES, "K9"],
    "codigo_siaf": _CLASSIFIER_CODES,
    "cod_clasif": ["21", "21.1", "23.4", "\\N.1", "2"],
    "id_area": _AREA_IDS,
    "id_parent_area": [*_AREA_IDS, 10030, 10030, 99],
    "area_name": ["F01", "Añó", "D6501", "F"],
    "cod_siaf_area": ["0000", "0001", "0101", "0202", ""],
    "id_fuente": [1, 2, 3, 5, 6],
    "esta_fuente": ["1", "1", "1", "0"],
    "id_nivel": [2, 2, 3],
    "activo_clasif": [1, 1, 0],
    "id_anio": [2021, 2022, 2023, 2024],
    "id_periodo_pla": [2021, 2022, 2023, 2024],
    "id_memo_requerimiento": range(12),
    "esta_cert": ["A", "A", "A", "X"],
    "tipo_cert": ["DP", "DP", "DP", "OT"],
}
_VALUES_BY_TYPE = {
    pa.string(): ["x", "Ñu"],
    pa.int64(): range(6),
    pa.date32(): [date(*day) for day in _DAYS] + [date(2025, 1, 1), None],
    pa.decimal128(19, 2): [
        Decimal(text)
        for text in ["0", "0.01", "100", "-100", "333.33", "12500", "50000"]
    ],
    pa.decimal128(24, 15): [
        Decimal(text) for text in ["1", "0.5", "3.3333", "0.499999999999999", "-1.0005"]
    ],
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(19,2)": pa.decimal128(19, 2),
}
_ROW_COUNTS = {
    **dict.fromkeys(MASTERS, 16),
    **dict.fromkeys(
        ["certificado", "expediente", "memo_requerimiento", "vw_certificacion"], 120
    ),
    **dict.fromkeys(
        ["certificado_fase", "certificado_secuencia", "certificado_meta", "vw_pim"], 400
    ),
    **dict.fromkeys(
        ["expediente_fase", "expediente_secuencia", "expediente_meta"], 1200
    ),
}


def _rows(rng: Random, schema: pa.Schema, count: int) -> list[dict]:
    def generate_value(field: pa.Field):
        if rng.random() < 0.07:
            return (
                rng.choice([None, "", "None", "\\N"])
                if field.type == pa.string()
                else None
            )
        return rng.choice(
            _VALUES_BY_COLUMN.get(field.name) or _VALUES_BY_TYPE[field.type]
        )

    rows = [
        {field.name: generate_value(field) for field in schema} for _ in range(count)
    ]
    return rows + rows[: count // 10]


def _to_messy_dbf(rng: Random, schema: pa.Schema, rows: list[dict]) -> bytes:
    """Serialize rows to DBF with schema drift: random field order and text widths, one missing field, one extra."""

    def to_dbf_field(field: pa.Field) -> Field:
        if pa.types.is_decimal(field.type):
            return Field(field.name.upper(), "N", 20, field.type.scale)
        return Field(
            field.name.upper(),
            *(("D", 8) if field.type == pa.date32() else ("C", rng.randint(12, 14))),
        )

    fields = [
        *rng.sample([to_dbf_field(field) for field in schema], len(schema) - 1),
        Field("EXTRA", "C", 3),
    ]
    records = [[row.get(field.name.lower()) for field in fields] for row in rows]
    return build_dbf_bytes(
        fields, records, deleted=range(0, len(rows), 9), foxpro=rng.random() < 0.5
    )


def write_messy_folder(folder: Path, scale: int, seed: int = 7) -> str:
    """Write all extracts to `folder` and return its path. A scale of 0 produces empty extracts."""
    rng, files, tables_by_extract = Random(seed), [], {}
    for name, spec in EXTRACT_SPECS.items():
        schema = to_arrow_schema(source_schema(spec))
        if "estado_env" not in schema.names:
            schema = schema.append(pa.field("estado_env", pa.string()))
        rows = _rows(rng, schema, _ROW_COUNTS[name] * scale)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
        files += [
            (delivery, f"{name}.dbf", _to_messy_dbf(rng, schema, rows[delivery::3]))
            for delivery in range(3)
        ]

    for name, master in MASTERS.items():
        columns = [column.split() for column in master.columns.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        table = pa.Table.from_pylist(
            _rows(rng, schema, _ROW_COUNTS[name] * scale), schema
        )
        if master.extract != name:
            table = table.add_column(
                0, "relacion", pa.array([name] * len(table), pa.string())
            )
        tables_by_extract.setdefault(master.extract, []).append(table)
    for extract, tables in tables_by_extract.items():
        pq.write_table(
            pa.concat_tables(tables, promote_options="default"),
            folder / f"{extract}.parquet",
        )

    valid_dbf = files[0][2]
    files += [
        (3, "copia.dbf", b""),
        (4, "copia.dbf", valid_dbf[:40]),
        (5, "copia.dbf", valid_dbf[:-9]),
        (5, "X.DBF", valid_dbf),
    ]
    archive = [
        {
            "ruta": f"{delivery}/{name}",
            "entrega": delivery,
            "nombre": name,
            "contenido": content,
        }
        for delivery, name, content in files
    ]
    pq.write_table(pa.Table.from_pylist(archive), folder / "archivo_dbf.parquet")
    return str(folder)
